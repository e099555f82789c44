"""The order and order-line fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffinhouse.functions.business import is_delivered
from tiffinhouse.operators.joins import salted_join

ORDER_FACT_COLUMNS = (
    "order_id",
    "order_timestamp",
    "order_date",
    "customer_id",
    "restaurant_id",
    "city",
    "cuisine",
    "payment_method",
    "order_status",
    "is_delivered",
    "items_count",
    "sales_qty",
    "subtotal",
    "discount",
    "delivery_fee",
    "gst",
    "sales_amount",
    "customer_rating",
    "delivery_time_min",
)

LINE_FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "restaurant_id",
    "f_id",
    "order_ts",
    "order_date",
    "city",
    "price",
    "quantity",
    "line_amount",
)


def build_order_fact(orders: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Return one fact row per raw order row, appending the raw columns listed in ``extra``."""
    return (
        orders.withColumnsRenamed(
            {
                "user_id": "customer_id",
                "r_id": "restaurant_id",
                "restaurant_city": "city",
            }
        )
        .withColumn("is_delivered", is_delivered())
        .select(*ORDER_FACT_COLUMNS, *extra)
    )


def build_order_line_fact(
    lines: DataFrame,
    orders: DataFrame,
    extra: Sequence[str] = (),
    unique_orders: bool = False,
) -> DataFrame:
    """Enrich each line with its order's timestamp, date and city, appending the line columns listed in ``extra``.

    Lines without a matching order are dropped. ``restaurant_id`` comes from the line, not the order. Set
    ``unique_orders`` when order ids are unique to skip skewed-key detection.
    """
    order_headers = orders.selectExpr(
        "order_id",
        "order_timestamp AS order_ts",
        "order_date",
        "restaurant_city AS city",
    )
    joined = salted_join(
        lines.withColumnRenamed("r_id", "restaurant_id"),
        order_headers,
        "order_id",
        unique=unique_orders,
    )
    return joined.select(*LINE_FACT_COLUMNS, *extra)
