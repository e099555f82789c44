"""Warehouse layout: a root folder with one subfolder per table."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.sources import files, scratch
from tiffinhouse.sources.tables import Table

# Maps each partitioned table to its partition column.
PARTITION_COLUMNS = {
    "fct_orders": "order_date",
    "fact_order_items": "order_date",
    "live_orders": "order_date",
    "monthly_city_sales": "month",
}


class Warehouse:
    """A collection of tables under ``folder``, which defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder)
            if folder
            else scratch.new_scratch_folder(spark, "warehouse").path
        )

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return files.join(self.folder, *parts)

    def table(self, name: str, version: int | None = None) -> Table:
        """Open a table, at its latest version by default. The table does not have to exist yet."""
        return Table(self.spark, self.path(name), PARTITION_COLUMNS.get(name), version)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        return self.table(name).replace(df).read()
