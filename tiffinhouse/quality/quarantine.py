"""Split orders into clean and quarantined tables based on data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tiffinhouse.functions.business import ORDER_STATUSES
from tiffinhouse.operators.joins import distinct_keys, salted_join
from tiffinhouse.operators.versions import flag_latest_records
from tiffinhouse.quality.checks import repeated_values
from tiffinhouse.session import map_concurrently
from tiffinhouse.sources.scratch import materialize, materialized
from tiffinhouse.sources.warehouse import Warehouse

CLEAN_TABLE = "orders_clean"
QUARANTINE_TABLE = "orders_quarantine"

_FLAG_COLUMNS = ("_stranger", "_repeated")


def has_invalid_status() -> Column:
    """Return a condition that is true when ``order_status`` is non-null and not in ``ORDER_STATUSES``."""
    return col("order_status").isNotNull() & ~col("order_status").isin(*ORDER_STATUSES)


def flag_order_key_issues(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add the flags ``_stranger`` (unknown customer) and ``_repeated`` (duplicate order ID), each true or null.

    Both checks use only the key columns, so full rows are joined only with two small sets of offending keys.
    """
    unknown_user_ids = distinct_keys(orders, "user_id").join(
        distinct_keys(users, "user_id"), "user_id", "left_anti"
    )
    duplicate_ids = repeated_values(orders, "order_id").selectExpr(
        "unique_field AS order_id", "true AS _repeated"
    )
    flagged = salted_join(
        orders,
        materialize(unknown_user_ids.withColumn("_stranger", lit(True))),
        "user_id",
        "left",
    )
    return salted_join(flagged, materialize(duplicate_ids), "order_id", "left").select(
        *orders.columns, *_FLAG_COLUMNS
    )


def assign_quarantine_reason(flagged: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first check each row fails, or null if the row is clean.

    Expects the materialized output of ``flag_order_key_issues``. Only the latest version of an order can be
    clean; if it fails a check, there is no fallback to an older version. Only rows with duplicate IDs are ranked.
    """
    duplicates = flag_latest_records(
        flagged.filter("_repeated"), "order_id", "_current"
    )
    reason = (
        when(col("order_id").isNull(), "null_order_id")
        .when(~col("_current"), "superseded")
        .when(col("user_id").isNull(), "null_user_id")
        .when(col("r_id").isNull(), "null_r_id")
        .when(col("_stranger"), "unknown_customer")
        .when(has_invalid_status(), "bad_status")
    )
    all_orders = duplicates.union(
        flagged.filter("_repeated IS NULL").withColumn("_current", lit(True))
    )
    return all_orders.withColumn("reason", reason).drop("_current", *_FLAG_COLUMNS)


def split_orders(orders: DataFrame, users: DataFrame, warehouse: Warehouse) -> None:
    """Write the clean and quarantine tables. Both come from one snapshot, so each input row lands in exactly one."""
    with materialized(flag_order_key_issues(orders, users)) as flagged:
        classified = assign_quarantine_reason(flagged)
        outputs = {
            CLEAN_TABLE: classified.filter("reason IS NULL").drop("reason"),
            QUARANTINE_TABLE: classified.filter("reason IS NOT NULL"),
        }
        map_concurrently(
            warehouse.spark,
            lambda name: warehouse.table(name).replace(outputs[name]),
            outputs,
        )
