"""Streaming data marts built from raw orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from tiffinhouse.functions.business import is_cancelled, is_delivered
from tiffinhouse.functions.numbers import total
from tiffinhouse.functions.text import extract_city
from tiffinhouse.models.facts import build_order_fact
from tiffinhouse.models.marts import (
    count_by_delivery_minutes,
    compute_delivery_percentiles,
)
from tiffinhouse.sources.tables import Table
from tiffinhouse.sources.warehouse import Warehouse
from tiffinhouse.streaming.sinks import (
    idempotent_append_writer,
    to_event_time,
    deduplicate_stream,
    for_each_batch,
    idempotent_update_writer,
)

REVENUE_TABLE = "live_city_revenue"
REJECTED_ORDERS_TABLE = "live_orders_set_aside"
SLA_TABLE = "live_delivery_sla"

MAX_DELAY_HOURS = 72


def track_city_revenue(
    orders: DataFrame, warehouse: Warehouse, max_delay_hours: int = MAX_DELAY_HOURS
) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Return two writers: one for daily orders and sales per city, and one for rows rejected as late or incomplete.

    Rows must arrive in ``loaded_at`` order. Lateness is computed from each row's order and load timestamps rather
    than the watermark, so results do not depend on batch boundaries. The watermark delay is slightly longer than
    the allowed delay and is used only to evict state for days that can no longer change.
    """
    within_max_delay = f"order_timestamp BETWEEN loaded_at - INTERVAL {max_delay_hours} HOURS AND loaded_at"
    is_valid = expr(f"order_id IS NOT NULL AND ({within_max_delay}) IS TRUE")
    valid_orders = (
        orders.filter(is_valid)
        .drop("loaded_at")
        .withColumn("placed", to_event_time("order_timestamp"))
        .withWatermark("placed", f"{max_delay_hours} hours 1 minute")
    )
    increments = deduplicate_stream(valid_orders).select(
        to_date("order_timestamp").alias("order_day"),
        extract_city("restaurant_city").alias("city"),
        lit(1).cast("bigint").alias("orders"),
        is_cancelled().cast("bigint").alias("cancelled"),
        when(is_delivered(), col("sales_amount")).alias("gmv"),
    )
    warehouse.table(REVENUE_TABLE).create(increments.schema)

    def update_totals(table: Table, batch_df: DataFrame, **notes) -> Table:
        sums = [total(name).alias(name) for name in ("orders", "cancelled", "gmv")]
        return table.replace(
            table.read().unionByName(batch_df).groupBy("order_day", "city").agg(*sums),
            **notes,
        )

    return (
        idempotent_update_writer(
            increments, warehouse, REVENUE_TABLE, update_totals
        ).outputMode("update"),
        idempotent_append_writer(
            orders.filter(~is_valid), warehouse, REJECTED_ORDERS_TABLE
        ),
    )


def track_delivery_sla(orders: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain exact delivery time percentiles per city and hour over all orders so far.

    The state is one count per city, hour and distinct delivery time, so it does not grow with order volume.
    """
    counts = count_by_delivery_minutes(build_order_fact(orders))
    warehouse.table(SLA_TABLE).create(compute_delivery_percentiles(counts).schema)

    def write_percentiles(all_counts: DataFrame, _batch_tag: str) -> None:
        warehouse.table(SLA_TABLE).replace(compute_delivery_percentiles(all_counts))

    return for_each_batch(counts, warehouse, [SLA_TABLE], write_percentiles).outputMode(
        "complete"
    )
