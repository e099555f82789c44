"""Incrementally update the fact tables from streams of raw orders and order lines."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tiffinhouse.models.facts import build_order_fact
from tiffinhouse.operators.merge import upsert
from tiffinhouse.operators.sketches import find_heavy_hitters
from tiffinhouse.operators.versions import LOAD_TIME_ORDER, get_latest_records
from tiffinhouse.sources.warehouse import Warehouse
from tiffinhouse.streaming.sinks import (
    idempotent_append_writer,
    to_event_time,
    for_each_batch,
)

ORDER_TABLE = "live_orders"
LINE_TABLE = "live_order_lines"
HEARTBEAT = "heartbeat"


def maintain_order_fact(orders: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest version of each order, even when versions arrive out of order.

    The fact table is the only state. A row replaces the stored one only if it is newer, so late data is always
    handled and batch replays are idempotent. New orders are appended, and an update rewrites only its date partition.
    """
    order_versions = build_order_fact(orders, extra=LOAD_TIME_ORDER)
    warehouse.table(ORDER_TABLE).create(order_versions.schema)

    def upsert_batch(batch_df: DataFrame, _batch_tag: str) -> None:
        upsert(
            warehouse.table(ORDER_TABLE),
            get_latest_records(batch_df, "order_id"),
            "order_id",
            newest_by=LOAD_TIME_ORDER,
        )

    return for_each_batch(order_versions, warehouse, [ORDER_TABLE], upsert_batch)


def write_joined_order_lines(
    lines: DataFrame, orders: DataFrame, warehouse: Warehouse, **options
) -> DataStreamWriter:
    """Append the output of ``join_order_line_streams`` to a table, forwarding ``options`` to the join."""
    return idempotent_append_writer(
        join_order_line_streams(lines, orders, **options), warehouse, LINE_TABLE
    )


def find_hot_orders(lines: DataFrame, min_share: float = 0.01) -> list[int]:
    """Return up to ``2 / min_share`` skewed order ids from historical lines, for ``join_order_line_streams``."""
    return sorted(
        order_id
        for order_id, *_ in find_heavy_hitters(
            lines, "order_id", min_share, min_share / 2
        ).collect()
    )


def join_order_line_streams(
    lines: DataFrame,
    orders: DataFrame,
    within_hours: int = 168,
    lateness: str = "1 hour",
    hot_orders: Collection[int] = (),
    lanes: int = 256,
) -> DataFrame:
    """Left join each line to every row of its order loaded up to ``within_hours`` before or after it.

    A match is emitted as soon as both rows have arrived. An unmatched line is emitted with ``matched`` false
    once the watermarks of both streams pass its join window, and state is evicted at the same point. Rows must
    arrive in ``loaded_at`` order, within ``lateness``. An idle stream can advance its watermark with rows whose
    optional ``heartbeat`` column is true; only their ``loaded_at`` is used.

    Streaming joins have no adaptive skew handling, so the lines of ``hot_orders`` are salted across ``lanes`` state
    keys, and only those orders' rows are replicated to each; every other row is stored once. Both settings are tied
    to the checkpoint and must stay the same across restarts.
    """
    salt_hash = F.hash("order_item_id", spark_partition_id())
    num_salts = when(col("order_id").isin(list(hot_orders)), lanes).otherwise(1)
    # Lines with a null order id get a negative salt, which never matches an order.
    line_salt = when(col("order_id").isNull(), -1 - pmod(salt_hash, 2**20)).otherwise(
        pmod(salt_hash, num_salts)
    )
    order_salts = when(col("order_id").isNotNull(), sequence(lit(0), num_salts - 1))
    left = _watermark_and_salt(
        lines,
        array(line_salt),
        lateness,
        "order_item_id",
        "order_id",
        "r_id",
        "f_id",
        "line_amount",
    )
    right = _watermark_and_salt(
        orders, order_salts, lateness, "order_timestamp", "restaurant_city"
    )
    # The wall-clock range determines which rows match. The event-time range only tells Spark when to evict state,
    # and is slightly wider because its interval arithmetic follows DST changes in the session time zone.
    join_condition = (
        expr("line.key = header.key AND line.lane = header.lane")
        & _time_range_condition("loaded_at", within_hours)
        & _time_range_condition("arrived", within_hours + 2)
    )
    return (
        left.alias("line")
        .join(right.alias("header"), join_condition, "left")
        .selectExpr(
            "order_item_id",
            "order_id",
            "r_id AS restaurant_id",
            "f_id",
            "line_amount",
            "order_timestamp AS order_ts",
            "restaurant_city AS city",
            "header.key IS NOT NULL AS matched",
        )
    )


def build_final_heartbeat(
    lines: DataFrame, orders: DataFrame, after_days: int = 30
) -> DataFrame:
    """Build the heartbeat row to send on both streams after they end, which flushes buffered lines as unmatched.

    ``lines`` and ``orders`` are static DataFrames of all streamed rows; if they are empty, so is the result.
    ``after_days`` must exceed the join window plus the allowed lateness.
    """
    heartbeat_time = F.max("loaded_at") + expr(f"INTERVAL {after_days} DAYS")
    load_times = lines.select("loaded_at").union(orders.select("loaded_at"))
    return load_times.agg(
        heartbeat_time.alias("loaded_at"), lit(True).alias(HEARTBEAT)
    ).dropna()


def reconcile_stream_join(
    lines: DataFrame, orders: DataFrame, warehouse: Warehouse, within_hours: int = 168
) -> DataFrame:
    """Return the differences between the ``write_joined_order_lines`` table and a batch join of all streamed rows.

    ``missing`` counts the copies of a row absent from the table, because a row exceeded the allowed lateness or
    a line is still buffered. It is negative for a line that was written as unmatched before its order arrived.
    """
    expected = join_order_line_streams(
        lines, orders, within_hours, hot_orders=find_hot_orders(lines)
    )
    actual = warehouse.read(LINE_TABLE).withColumn("missing", lit(-1))
    signed_counts = expected.withColumn("missing", lit(1)).unionByName(actual)
    return (
        signed_counts.groupBy(*expected.columns)
        .agg(F.sum("missing").alias("missing"))
        .filter("missing != 0")
    )


def _watermark_and_salt(
    df: DataFrame, lanes: Column, lateness: str, *payload_cols: str
) -> DataFrame:
    """Add a watermark and replicate each row per salt in ``lanes``. Rows with no salt still advance the watermark."""
    if HEARTBEAT in df.columns:
        lanes = when(~col(HEARTBEAT).eqNullSafe(True), lanes)
    return (
        df.withColumns(
            {"key": coalesce("order_id", lit(0)), "arrived": to_event_time("loaded_at")}
        )
        .withWatermark("arrived", lateness)
        .select(
            "key", explode(lanes).alias("lane"), "arrived", "loaded_at", *payload_cols
        )
    )


def _time_range_condition(time_col: str, hours: int) -> Column:
    interval = f"INTERVAL {hours} HOURS"
    return expr(
        f"header.{time_col} >= line.{time_col} - {interval} AND header.{time_col} <= line.{time_col} + {interval}"
    )
