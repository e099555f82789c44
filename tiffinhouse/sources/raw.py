"""Read input tables from a data directory containing either ``<name>.parquet`` files or warehouse tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from tiffinhouse.functions.business import timestamp_ntz_literal
from tiffinhouse.functions.text import parse_as
from tiffinhouse.sources import files
from tiffinhouse.sources.schemas import FEEDS, TABLE_SCHEMAS
from tiffinhouse.sources.tables import Table


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read an input table. The declared schema avoids an inference job; ``declared=False`` uses the Parquet schema."""
    path = files.join(data_dir, f"{name}.parquet")
    if files.exists(spark, path):
        reader = spark.read.schema(TABLE_SCHEMAS[name]) if declared else spark.read
        return reader.parquet(files.escape_glob(path))
    return conform_to_schema(
        Table(spark, files.join(data_dir, name)).read(), TABLE_SCHEMAS[name]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a raw table to its declared schema, regardless of how the full loader stored it.

    Column names are lowercased and spaces are replaced with underscores. Columns that fell back to strings are
    parsed and other inferred types are cast; invalid values become null. A table loaded without ``loaded_at``
    is unversioned, so all its rows get the same default timestamp.
    """
    df = df.toDF(*("_".join(name.lower().split()) for name in df.columns))
    if "loaded_at" not in df.columns:
        df = df.withColumn("loaded_at", timestamp_ntz_literal("1970-01-01"))
    source_types = dict(df.dtypes)

    def cast_column(name: str, data_type: DataType) -> Column:
        return (
            parse_as(name, data_type)
            if source_types.get(name) == "string"
            else col(name).try_cast(data_type)
        )

    return df.select(
        [cast_column(field.name, field.dataType).alias(field.name) for field in schema]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_raw_tables(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = FEEDS
) -> dict[str, DataFrame]:
    """Read the raw tables for ``feeds`` (all seven by default), keyed by table name."""
    return {f"raw_{feed}": read_table(spark, data_dir, f"raw_{feed}") for feed in feeds}
