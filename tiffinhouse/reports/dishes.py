"""Best-selling dish reports and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, desc, size

from tiffinhouse.functions.business import is_delivered
from tiffinhouse.functions.numbers import total
from tiffinhouse.functions.text import extract_city
from tiffinhouse.operators.itemsets import find_frequent_itemsets
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.ranking import top_k_per_group
from tiffinhouse.operators.sketches import find_heavy_hitters
from tiffinhouse.operators.versions import get_latest_records


def best_sellers_by_city(
    order_lines: DataFrame, orders: DataFrame, food: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` dishes per city by delivered revenue. Unknown dishes are included with a null name."""
    deliveries = (
        get_latest_records(
            orders, "order_id", columns=["restaurant_city", "order_status"]
        )
        .filter(is_delivered() & col("restaurant_city").isNotNull())
        .select("order_id", extract_city("restaurant_city").alias("city"))
    )
    latest_lines = get_latest_records(
        order_lines,
        "order_item_id",
        columns=["order_id", "f_id", "quantity", "line_amount"],
    )
    sales = (
        lookup_join(latest_lines.filter("f_id IS NOT NULL"), deliveries, "order_id")
        .groupBy("city", "f_id")
        .agg(total("quantity").alias("units"), total("line_amount").alias("revenue"))
    )
    food_names = food.groupBy("f_id").agg(F.min("item").alias("food_name"))
    return (
        top_k_per_group(sales, ["city"], [desc("revenue"), col("f_id")], k, "dish_rank")
        .join(food_names, "f_id", "left")
        .select("city", "f_id", "food_name", "units", "revenue", "dish_rank")
    )


def find_frequent_dishes(
    order_lines: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return dishes that appear on at least ``min_share`` of all order lines, with approximate line counts."""
    return find_heavy_hitters(order_lines, "f_id", min_share, error).toDF(
        "f_id", "lines", "total_lines"
    )


def dishes_ordered_together(
    order_lines: DataFrame,
    min_baskets: int = 3,
    support_divisor: int = 2000,
    max_size: int = 4,
) -> DataFrame:
    """Return sets of two or more dishes in at least ``min_baskets`` orders, with support >= ``1 / support_divisor``."""
    return find_frequent_itemsets(
        order_lines, "order_id", "f_id", min_baskets, support_divisor, max_size
    ).select(
        array_join("items", "+").alias("dishes"),
        size("items").alias("set_size"),
        "baskets",
        "lift",
    )
