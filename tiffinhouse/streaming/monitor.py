"""Data quality checks on the order stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from tiffinhouse.functions.numbers import total
from tiffinhouse.operators.joins import flag_key_exists
from tiffinhouse.quality.quarantine import has_invalid_status
from tiffinhouse.sources.schemas import DAY, LONG, columns
from tiffinhouse.sources.scratch import materialized
from tiffinhouse.sources.tables import Table
from tiffinhouse.sources.warehouse import Warehouse
from tiffinhouse.streaming.sinks import deduplicate_stream, idempotent_update_writer

REPORT_TABLE = "live_order_quality"

_COUNT_COLUMNS = (
    "row_count",
    "null_keys",
    "bad_status",
    "unknown_customers",
    "repeated_ids",
)


def monitor_orders(
    orders: DataFrame, users: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count order quality check failures per load day. Rows must arrive in ``loaded_at`` order.

    A duplicate id counts no matter when it first appeared, so a watermark cannot bound the state. The ids are kept
    in Spark's state store, where each batch looks up only its own keys; use RocksDB, as ``build_session`` does.
    """
    warehouse.table(REPORT_TABLE).create(
        columns(load_day=DAY, **dict.fromkeys(_COUNT_COLUMNS, LONG))
    )

    def update_report(report: Table, batch_df: DataFrame, **notes) -> Table:
        with materialized(batch_df) as batch_df:
            # Count every row with an id as a duplicate, then subtract one for each id's first occurrence.
            ids = batch_df.groupBy("order_id").agg(
                F.min("load_day").alias("load_day"), F.max("is_new").alias("is_new")
            )
            first_seen = ids.filter("is_new").selectExpr(
                "load_day", "-1 AS repeated_ids"
            )
            increments = _flag_check_failures(
                batch_df.filter("is_new IS NULL"), users
            ).unionByName(first_seen, allowMissingColumns=True)
            sums = [total(name).alias(name) for name in _COUNT_COLUMNS]
            return report.replace(
                report.read().unionByName(increments).groupBy("load_day").agg(*sums),
                **notes
            )

    orders_to_check = orders.select(
        "order_id",
        "user_id",
        "r_id",
        "order_status",
        to_date("loaded_at").alias("load_day"),
    )
    new_ids = deduplicate_stream(orders.select("order_id").dropna()).withColumn(
        "is_new", lit(True)
    )
    orders_and_new_ids = orders_to_check.unionByName(new_ids, allowMissingColumns=True)
    return idempotent_update_writer(
        orders_and_new_ids, warehouse, REPORT_TABLE, update_report
    ).outputMode("update")


def _flag_check_failures(batch_df: DataFrame, users: DataFrame) -> DataFrame:
    """Return a 0/1 flag per row for each of the report's count columns."""
    checks = {
        "row_count": lit(True),
        "null_keys": expr("order_id IS NULL OR user_id IS NULL OR r_id IS NULL"),
        "bad_status": has_invalid_status(),
        "unknown_customers": expr("user_id IS NOT NULL AND NOT known"),
        "repeated_ids": expr("order_id IS NOT NULL"),
    }
    flagged_df = flag_key_exists(batch_df, "user_id", users, "user_id", "known")
    return flagged_df.select(
        "load_day",
        *(condition.cast("bigint").alias(name) for name, condition in checks.items())
    )
