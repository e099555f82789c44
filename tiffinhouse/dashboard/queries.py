"""Entry points that compute the dashboard panels, or their underlying extracts, from a data folder.

By default, panels are unfiltered and computed from the raw tables. With ``stored``, the folder must be a warehouse;
panels then read the marts materialized by the last build and never scan the orders.
"""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from tiffinhouse.dashboard import extracts, panels
from tiffinhouse.dashboard.selection import UNFILTERED, Selection, SelectionBatch
from tiffinhouse.models import marts
from tiffinhouse.models.queries import read_order_fact, read_restaurant_dimension
from tiffinhouse.session import map_concurrently
from tiffinhouse.sources import scratch
from tiffinhouse.sources.raw import read_tables
from tiffinhouse.sources.warehouse import Warehouse


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total counts of reviews, restaurants, orders and users."""
    raw_dfs = read_tables(
        spark, data_dir, "raw_reviews", "raw_restaurants", "raw_orders", "raw_users"
    )
    return panels.headline_counts(*raw_dfs)


def top_restaurants(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Return the top 20 restaurants by revenue from delivered orders."""
    return panels.get_top_restaurants(_read_performance_mart(spark, data_dir, stored))


def slice_mart(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = UNFILTERED,
    stored: bool = False,
) -> DataFrame:
    """Filter the revenue mart to the selected cities and months."""
    return selection.apply(_read_revenue_mart(spark, data_dir, stored))


def period_kpis(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = UNFILTERED,
    stored: bool = False,
) -> DataFrame:
    """Return monthly orders, sales, average order value and cancellation percentage for the selection."""
    return panels.monthly_kpis(_read_revenue_mart(spark, data_dir, stored), selection)


def period_change(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = UNFILTERED,
    stored: bool = False,
) -> DataFrame:
    """Compare the KPIs of the latest selected month with those of the previous available month."""
    return panels.latest_month_change(period_kpis(spark, data_dir, selection, stored))


def city_ranking(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    """Rank the cities in the revenue mart by all-time sales."""
    return panels.rank_cities(_read_revenue_mart(spark, data_dir, stored))


def revenue_series(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = UNFILTERED,
    stored: bool = False,
) -> DataFrame:
    """Return zero-filled monthly sales for the top six selected cities."""
    return panels.sales_series(_read_revenue_mart(spark, data_dir, stored), selection)


def restaurant_share(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = UNFILTERED,
    stored: bool = False,
) -> DataFrame:
    """Return the top restaurants located in the selected cities, each with its percentage of their combined revenue."""
    top_restaurants_df = top_restaurants(spark, data_dir, stored)
    return panels.restaurant_shares(
        top_restaurants_df, _read_revenue_mart(spark, data_dir, stored), selection
    )


def city_delivery_speed(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = UNFILTERED,
    stored: bool = False,
) -> DataFrame:
    """Return the typical delivery time in minutes for each selected city."""
    return panels.delivery_speeds(
        _read_sla_mart(spark, data_dir, stored),
        _read_revenue_mart(spark, data_dir, stored),
        selection,
    )


def orders_by_hour(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = UNFILTERED,
    stored: bool = False,
) -> DataFrame:
    """Count deliveries by hour of day across the selected cities."""
    return panels.hourly_deliveries(
        _read_sla_mart(spark, data_dir, stored),
        _read_revenue_mart(spark, data_dir, stored),
        selection,
    )


def filter_domain(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Return the months and the number of cities available in the dashboard filters."""
    return panels.filter_options(_read_revenue_mart(spark, data_dir, stored))


def dashboard_selections(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Compute all dashboard metrics for every city and year combination. Null means all cities or all years."""
    revenue_df, *other_mart_dfs = map_concurrently(
        spark, scratch.materialize, _read_marts(spark, data_dir, stored)
    )
    cities, years = revenue_df.agg(
        collect_set("city"), collect_set(F.year("month"))
    ).first()
    city_year_pairs = list(product([None, *cities], [None, *years]))
    selections = SelectionBatch(
        [
            Selection(
                None if city is None else [city],
                (),
                year and date(year, 1, 1),
                year and date(year, 12, 1),
            )
            for city, year in city_year_pairs
        ]
    )
    metrics_df = panels.all_figures(
        revenue_df, *other_mart_dfs, summary_stats(spark, data_dir), selections
    )
    city, year = (
        lit(list(values))[col("selection_no")] for values in zip(*city_year_pairs)
    )
    return (
        metrics_df.union(panels.change_figures(revenue_df, selections))
        .select(
            city.cast("string").alias("selected_city"),
            year.cast("int").alias("selected_year"),
            "*",
        )
        .drop("selection_no")
    )


def export_dashboard_data(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Write the four JSON extracts and return a per-field profile of the written files."""
    output_dir = export_dir or scratch.new_scratch_folder(spark, "extracts").path
    extracts.write_extracts(
        spark, read_extract_rows(spark, data_dir, stored), output_dir
    )
    return extracts.describe_extracts(spark, output_dir)


def read_extract_rows(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> dict[str, DataFrame]:
    """Return the DataFrames of the four extracts, keyed by name."""
    return extracts.build_extracts(
        *_read_marts(spark, data_dir, stored), summary_stats(spark, data_dir)
    )


def _read_marts(spark: SparkSession, data_dir: str, stored: bool) -> list[DataFrame]:
    return [
        reader(spark, data_dir, stored)
        for reader in (_read_revenue_mart, _read_sla_mart, _read_performance_mart)
    ]


def _read_revenue_mart(spark: SparkSession, data_dir: str, stored: bool) -> DataFrame:
    if stored:
        return Warehouse(spark, data_dir).read("mart_city_revenue")
    return marts.city_revenue(read_order_fact(spark, data_dir))


def _read_sla_mart(spark: SparkSession, data_dir: str, stored: bool) -> DataFrame:
    if stored:
        return Warehouse(spark, data_dir).read("mart_delivery_sla")
    return marts.delivery_sla(read_order_fact(spark, data_dir))


def _read_performance_mart(
    spark: SparkSession, data_dir: str, stored: bool
) -> DataFrame:
    if stored:
        return Warehouse(spark, data_dir).read("mart_restaurant_performance")
    return marts.restaurant_performance(
        read_order_fact(spark, data_dir), read_restaurant_dimension(spark, data_dir)
    )
