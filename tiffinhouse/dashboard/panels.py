"""Metric calculations for each dashboard panel.

Except for ``headline_counts`` and ``get_top_restaurants``, the inputs are marts already limited to the top
cities or restaurants. Their size does not grow with order volume, so unpartitioned windows are safe here.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    desc_nulls_last,
    explode,
    flatten,
    lead,
    lit,
    map_from_entries,
    map_keys,
    row_number,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tiffinhouse.dashboard.selection import UNFILTERED, AnySelection
from tiffinhouse.functions.numbers import exact_ratio, rounded_ratio, total
from tiffinhouse.functions.text import extract_city
from tiffinhouse.operators.ranking import top_k_rows
from tiffinhouse.operators.tally import union_all

TOP_RESTAURANTS = 20
SERIES_CITIES = 6
METRICS = ("orders", "gmv", "aov", "cancel_pct")
FLAT_TREND_THRESHOLD_PCT = 0.5


def headline_counts(
    reviews_df: DataFrame,
    restaurants_df: DataFrame,
    orders_df: DataFrame,
    users_df: DataFrame,
) -> DataFrame:
    """Return a single row with the row count of each raw table. Dashboard filters do not apply."""
    tables = {
        "total_reviews": reviews_df,
        "total_restaurants": restaurants_df,
        "total_orders": orders_df,
        "total_users": users_df,
    }
    tagged_df = union_all(
        df.selectExpr(f"{index} AS place") for index, df in enumerate(tables.values())
    )
    return tagged_df.selectExpr(
        *(f"count_if(place = {index}) AS {name}" for index, name in enumerate(tables))
    )


def get_top_restaurants(
    performance_df: DataFrame, k: int = TOP_RESTAURANTS
) -> DataFrame:
    """Return the top ``k`` rows of the restaurant mart by revenue, with ``revenue_rank`` as the first column."""
    tiebreakers = [
        asc_nulls_last(name)
        for name in ("restaurant_id", "restaurant_name", "city", "cuisine")
    ]
    return top_k_rows(
        performance_df, [desc_nulls_last("revenue"), *tiebreakers], k, "revenue_rank"
    )


def monthly_kpis(
    revenue_df: DataFrame, selection: AnySelection = UNFILTERED
) -> DataFrame:
    """Aggregate the selected cities by month. Ratios are weighted by order count rather than simply averaged."""
    cancelled_orders = F.sum(col("cancel_rate").cast("decimal(5,4)") * col("orders"))
    return (
        selection.apply(revenue_df)
        .groupBy(*selection.keys, "month")
        .agg(
            F.sum("orders").alias("orders"),
            total("gmv").alias("gmv"),
            coalesce(
                try_divide(total("gmv"), F.sum("delivered_orders")), lit(0.0)
            ).alias("aov"),
            try_divide((cancelled_orders * 100).cast("double"), F.sum("orders")).alias(
                "cancel_pct"
            ),
        )
    )


def latest_month_change(kpis_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compare each metric in the latest month with the previous available month, partitioned by ``keys``.

    ``trend`` is 'up' for an improvement and 'down' for a deterioration, so a falling cancel rate is 'up'.
    """
    metrics_df = kpis_df.unpivot(
        [*keys, "month"],
        [col(name).cast("double") for name in METRICS],
        "metric",
        "current_value",
    )
    recency_window = Window.partitionBy(*keys, "metric").orderBy(desc("month"))
    pct_change = try_divide(
        (col("current_value") - col("previous_value")) * 100, "previous_value"
    )
    improvement = when(col("metric") == "cancel_pct", -pct_change).otherwise(pct_change)
    trend = (
        when(F.abs(pct_change) < FLAT_TREND_THRESHOLD_PCT, "flat")
        .when(improvement > 0, "up")
        .when(improvement < 0, "down")
    )
    return (
        metrics_df.withColumn(
            "previous_value", lead("current_value").over(recency_window)
        )
        .withColumn("recency", row_number().over(recency_window))
        .filter("recency = 1")
        .select(
            *keys,
            "metric",
            "current_value",
            "previous_value",
            pct_change.alias("pct_change"),
            trend.alias("trend"),
        )
    )


def rank_cities(revenue_df: DataFrame) -> DataFrame:
    """Rank the cities in the revenue mart by all-time sales."""
    sales_df = revenue_df.groupBy("city").agg(total("gmv").alias("gmv"))
    return sales_df.withColumn("city_rank", _rank_by_sales())


def sales_series(
    revenue_df: DataFrame, selection: AnySelection = UNFILTERED, k: int = SERIES_CITIES
) -> DataFrame:
    """Return monthly sales for the top ``k`` selected cities by all-time sales.

    Each series covers every month in range for which any selected city has data. Missing months are filled with 0.
    """
    in_range_entry = when(selection.has_month(), struct("month", "gmv"))
    keys = selection.keys
    all_months = array_distinct(
        flatten(collect_list(map_keys("by_month")).over(Window.partitionBy(*keys)))
    )
    return (
        selection.offer(revenue_df)
        .filter(selection.has_city())
        .groupBy(*keys, "city")
        .agg(
            total("gmv").alias("gmv"),
            map_from_entries(collect_list(in_range_entry)).alias("by_month"),
        )
        .withColumns({"months": all_months, "city_rank": _rank_by_sales(keys)})
        .filter(col("city_rank") <= k)
        .withColumn("month", explode("months"))
        .select(
            *keys,
            "city",
            "month",
            coalesce(try_element_at("by_month", "month"), lit(0)).alias("gmv"),
        )
    )


def restaurant_shares(
    top_restaurants_df: DataFrame,
    revenue_df: DataFrame,
    selection: AnySelection = UNFILTERED,
) -> DataFrame:
    """Return the top restaurants located in the selected cities, each with its percentage of their combined revenue."""
    filtered_df = _filter_selected_cities(
        top_restaurants_df, extract_city("city"), revenue_df, selection
    )
    revenue = coalesce("revenue", lit(0))
    share = rounded_ratio(
        revenue * 100, F.sum(revenue).over(Window.partitionBy(*selection.keys)), 1
    ).alias("share_pct")
    return filtered_df.select(
        *selection.keys,
        "revenue_rank",
        "restaurant_id",
        "restaurant_name",
        "city",
        "revenue",
        share,
    )


def delivery_speeds(
    sla_df: DataFrame, revenue_df: DataFrame, selection: AnySelection = UNFILTERED
) -> DataFrame:
    """Rank the selected cities, fastest first, by the delivery-weighted mean of their hourly median minutes."""
    weighted_sum = total(col("p50").cast("decimal(20,1)") * col("delivered_orders"))
    city_totals_df = (
        _filter_selected_cities(sla_df, col("city"), revenue_df, selection)
        .groupBy(*selection.keys, "city")
        .agg(
            weighted_sum.alias("weighted"),
            F.sum("delivered_orders").alias("deliveries"),
        )
    )
    speed_window = Window.partitionBy(*selection.keys).orderBy(
        exact_ratio("weighted", "deliveries"), "city"
    )
    return city_totals_df.select(
        *selection.keys,
        "city",
        rounded_ratio("weighted", "deliveries", 1).alias("minutes"),
        row_number().over(speed_window).alias("speed_rank"),
    )


def hourly_deliveries(
    sla_df: DataFrame, revenue_df: DataFrame, selection: AnySelection = UNFILTERED
) -> DataFrame:
    """Count deliveries in the selected cities for each of the 24 hours of the day."""
    all_hours_df = sla_df.sparkSession.range(24, numPartitions=1).selectExpr(
        "int(id) AS order_hour"
    )
    return (
        _filter_selected_cities(sla_df, col("city"), revenue_df, selection)
        .filter(col("order_hour").isNotNull())
        .unionByName(selection.offer(all_hours_df), allowMissingColumns=True)
        .groupBy(*selection.keys, "order_hour")
        .agg(total("delivered_orders").alias("delivered_orders"))
    )


def filter_options(revenue_df: DataFrame) -> DataFrame:
    """Return one row per available month, each with the overall first and last month and the number of cities."""
    options_df = revenue_df.agg(
        array_sort(collect_set("month")).alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        size(collect_set("city")).cast("bigint").alias("cities"),
    )
    return options_df.select(
        explode("months").alias("month"), "first_month", "last_month", "cities"
    )


def all_figures(
    revenue_df: DataFrame,
    sla_df: DataFrame,
    performance_df: DataFrame,
    counts_df: DataFrame,
    selection: AnySelection = UNFILTERED,
) -> DataFrame:
    """Return all dashboard metrics except the percentage changes, in long format: panel, series, label and value."""
    to_rows = partial(_to_panel_rows, selection.keys)
    totals_df = selection.offer(
        counts_df.unpivot([], counts_df.columns, "label", "value")
    )
    latest_df = latest_month_change(monthly_kpis(revenue_df, selection), selection.keys)
    shares_df = restaurant_shares(
        get_top_restaurants(performance_df), revenue_df, selection
    )
    return union_all(
        [
            to_rows("totals", totals_df, "label", "value"),
            to_rows("period", latest_df, "metric", "current_value"),
            to_rows(
                "revenue",
                sales_series(revenue_df, selection),
                "month",
                "gmv",
                series="city",
            ),
            to_rows("restaurants", shares_df, "revenue_rank", "share_pct"),
            to_rows(
                "speed",
                delivery_speeds(sla_df, revenue_df, selection),
                "city",
                "minutes",
            ),
            to_rows(
                "hours",
                hourly_deliveries(sla_df, revenue_df, selection),
                "order_hour",
                "delivered_orders",
            ),
        ]
    )


def change_figures(
    revenue_df: DataFrame, selection: AnySelection = UNFILTERED
) -> DataFrame:
    """Return the latest month's percentage changes, with the same schema as ``all_figures``."""
    changes_df = latest_month_change(
        monthly_kpis(revenue_df, selection), selection.keys
    )
    return _to_panel_rows(selection.keys, "change", changes_df, "metric", "pct_change")


def _rank_by_sales(keys: Sequence[str] = ()) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy(desc("gmv"), "city"))


def _filter_selected_cities(
    rows: DataFrame, city: Column, revenue_df: DataFrame, selection: AnySelection
) -> DataFrame:
    """Filter rows to the selected cities. Only cities in the revenue mart are selectable, so others are dropped."""
    selected_cities_df = (
        selection.apply(revenue_df.select("city"))
        .distinct()
        .withColumnRenamed("city", "selected_city")
    )
    return rows.join(selected_cities_df, city == col("selected_city")).drop(
        "selected_city"
    )


def _to_panel_rows(
    keys: Sequence[str],
    name: str,
    rows: DataFrame,
    label: str,
    value: str,
    series: str = "",
) -> DataFrame:
    return rows.select(
        *keys,
        lit(name).alias("panel"),
        (col(series) if series else lit("")).alias("series"),
        col(label).cast("string").alias("label"),
        col(value).cast("double").alias("value"),
    )
