"""Entry points that build a warehouse from the raw tables in a data directory.

The incremental entry points are backfills: they replay the history in batches, each limited to the rows loaded
before the next cutoff, and so produce the same table as runs on those dates would have.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffinhouse.functions.business import timestamp_ntz_literal
from tiffinhouse.functions.numbers import EXACT_DECIMAL_TYPE
from tiffinhouse.models.dimensions import CALENDAR_RANGE
from tiffinhouse.models.queries import read_restaurant_dimension
from tiffinhouse.operators.tally import create_status_df, count_dataframes, union_all
from tiffinhouse.sources.raw import read_raw_tables, read_table, read_tables
from tiffinhouse.sources.warehouse import Warehouse

# Maps each order mart to its order count column and its primary measure.
_MART_MEASURES = {
    "mart_delivery_sla": ("delivered_orders", "p90"),
    "mart_city_revenue": ("orders", "gmv"),
    "mart_restaurant_performance": ("orders", "revenue"),
}


def filter_by_load_time(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Return the rows with ``start <= loaded_at < end``. Pass ``None`` to leave either side unbounded."""
    if start:
        df = df.filter(col("loaded_at") >= timestamp_ntz_literal(start))
    return df.filter(col("loaded_at") < timestamp_ntz_literal(end)) if end else df
