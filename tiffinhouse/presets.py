"""Preset filters and dates for the sample tables, whose orders run from 2024 to June 2026.

The queries themselves hard-code no city or date, and nothing in the library imports this module. It shows how to
configure a recurring report's options in one place.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.dashboard import queries as dashboard
from tiffinhouse.dashboard.selection import Selection
from tiffinhouse.learning import queries as learning
from tiffinhouse.models import queries as models
from tiffinhouse.models.dimensions import CALENDAR_RANGE
from tiffinhouse.plans import queries as plans

DEFAULT_SELECTION = Selection(
    except_cities=("Ombrisal",),
    first_month=date(2025, 1, 1),
    last_month=date(2025, 12, 1),
)
BACKFILL_CUTOFFS = ("2026-01-01", "2026-04-01")
HOLDOUT_START = date(2026, 1, 1)
LAST_MONTH = date(2026, 6, 1)


def slice_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue mart filtered by ``DEFAULT_SELECTION``."""
    return dashboard.slice_mart(spark, data_dir, selection=DEFAULT_SELECTION)


def period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly KPIs for ``DEFAULT_SELECTION``."""
    return dashboard.period_kpis(spark, data_dir, selection=DEFAULT_SELECTION)


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's change for ``DEFAULT_SELECTION``."""
    return dashboard.period_change(spark, data_dir, selection=DEFAULT_SELECTION)


def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top cities' monthly sales for ``DEFAULT_SELECTION``."""
    return dashboard.revenue_series(spark, data_dir, selection=DEFAULT_SELECTION)


def restaurant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top restaurants' shares for ``DEFAULT_SELECTION``."""
    return dashboard.restaurant_share(spark, data_dir, selection=DEFAULT_SELECTION)


def city_delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery minutes per city for ``DEFAULT_SELECTION``."""
    return dashboard.city_delivery_speed(spark, data_dir, selection=DEFAULT_SELECTION)


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries per hour for ``DEFAULT_SELECTION``."""
    return dashboard.orders_by_hour(spark, data_dir, selection=DEFAULT_SELECTION)


def daily_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sales per city over the range of the date dimension."""
    return models.daily_city_revenue(spark, data_dir, calendar=CALENDAR_RANGE)


def incremental_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the order fact by high-water mark at ``BACKFILL_CUTOFFS``."""
    return plans.incremental_fct_orders(spark, data_dir, cutoffs=BACKFILL_CUTOFFS)


def incremental_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the order-line fact by high-water mark at ``BACKFILL_CUTOFFS``."""
    return plans.incremental_fact_order_items(spark, data_dir, cutoffs=BACKFILL_CUTOFFS)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the order fact by upserting on its key at ``BACKFILL_CUTOFFS``."""
    return plans.upsert_orders(spark, data_dir, cutoffs=BACKFILL_CUTOFFS)


def rebuild_selected_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the order marts individually after a backfill at ``BACKFILL_CUTOFFS``."""
    return plans.rebuild_selected_marts(spark, data_dir, cutoffs=BACKFILL_CUTOFFS)


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh monthly city sales for the months affected by loads since the start of ``LAST_MONTH``."""
    return plans.refresh_changed_months(spark, data_dir, changed_since=str(LAST_MONTH))


def learn_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of reviews from ``HOLDOUT_START`` onwards."""
    return learning.learn_review_sentiment(spark, data_dir, held_out_from=HOLDOUT_START)


def learn_review_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the topic of reviews from ``HOLDOUT_START`` onwards."""
    return learning.learn_review_topic(spark, data_dir, held_out_from=HOLDOUT_START)


def learn_key_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the key issue of reviews from ``HOLDOUT_START`` onwards."""
    return learning.learn_key_issue(spark, data_dir, held_out_from=HOLDOUT_START)


def predict_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delivery minutes of orders from ``HOLDOUT_START`` onwards."""
    return learning.predict_delivery_time(spark, data_dir, held_out_from=HOLDOUT_START)


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation risk of orders from ``HOLDOUT_START`` onwards."""
    return learning.predict_cancellation(spark, data_dir, held_out_from=HOLDOUT_START)


def recommend_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend restaurants based on the orders before ``HOLDOUT_START``."""
    return learning.recommend_restaurants(spark, data_dir, held_out_from=HOLDOUT_START)


def forecast_city_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per city for ``LAST_MONTH``."""
    return learning.forecast_city_orders(spark, data_dir, held_out_from=LAST_MONTH)
