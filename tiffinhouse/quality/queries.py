"""Entry points for data quality checks and audits on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiffinhouse.functions.business import ORDER_STATUSES
from tiffinhouse.models.dimensions import build_customer_dimension
from tiffinhouse.models.facts import build_order_fact
from tiffinhouse.operators.sketches import profile_columns
from tiffinhouse.operators.tally import union_all
from tiffinhouse.quality import audits, quarantine
from tiffinhouse.sources.raw import read_raw_tables, read_table, read_tables
from tiffinhouse.sources.schemas import FEEDS, TIMESTAMPED_FEEDS
from tiffinhouse.sources.warehouse import Warehouse

TABLE_KEYS = {
    "raw_orders": "order_id",
    "raw_order_items": "order_item_id",
    "raw_restaurants": "id",
    "raw_users": "user_id",
    "raw_reviews": "review_id",
}


def quarantine_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the clean and quarantine tables, and return the quarantined orders with their reasons."""
    warehouse = Warehouse(spark, warehouse_dir)
    quarantine.split_orders(
        *read_tables(spark, data_dir, "raw_orders", "raw_users"), warehouse
    )
    quarantined = warehouse.read(quarantine.QUARANTINE_TABLE)
    return quarantined.select(
        "order_id", "user_id", "r_id", "order_status", "loaded_at", "reason"
    )


def late_orders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving order rows that a daily high-water mark misses. If there are many, run a full refresh."""
    return audits.find_missed_orders(read_table(spark, data_dir, "raw_orders"))


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped or duplicated by each foreign key join in the star schema."""
    table_names = {
        name
        for key in audits.FOREIGN_KEYS
        for name in (key.child_table, key.parent_table)
    }
    return audits.audit_foreign_keys(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def reconcile_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose totals do not match their order lines, along with orphaned lines."""
    return audits.find_mismatched_orders(
        *read_tables(spark, data_dir, "raw_orders", "raw_order_items")
    )


def reconcile_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount paid does not reconcile with their subtotal, discount, fee and tax."""
    return audits.find_mischarged_orders(read_table(spark, data_dir, "raw_orders"))


def menu_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per restaurant, the order lines that are not on the menu or differ from the menu price."""
    return audits.audit_menu_deviations(
        *read_tables(spark, data_dir, "raw_order_items", "raw_menu")
    )


def load_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw table and load date, flagging dates where a load appears to be missing or duplicated."""
    return audits.audit_load_volumes(
        read_raw_tables(spark, data_dir, TIMESTAMPED_FEEDS)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count and approximate distinct count for every column of the raw tables."""
    return union_all(
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in read_raw_tables(spark, data_dir).items()
    )
