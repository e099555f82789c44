"""Helpers for small result tables: row counts across multiple DataFrames and job status records."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def count_dataframes(
    labelled_dfs: Sequence[tuple[tuple, DataFrame]],
    label_schema: str,
    amount: str | None = None,
) -> DataFrame:
    """Count the rows of multiple DataFrames with a single shuffle. Every input gets a result row, even if empty.

    Each input pairs a tuple of labels, matching the DDL string ``label_schema``, with a DataFrame. The result has the
    labels, ``row_count`` and, if ``amount`` is given, the sum of that column for the inputs that have it.
    """
    spark = labelled_dfs[0][1].sparkSession
    zero_counts_df = spark.range(len(labelled_dfs), numPartitions=1).selectExpr(
        "int(id) AS _part", "0 AS _row", "bigint(null) AS _sum"
    )
    tagged_dfs = (
        df.selectExpr(
            f"{i} AS _part",
            "1 AS _row",
            f"{amount if amount in df.columns else 'null'} AS _sum",
        )
        for i, (_, df) in enumerate(labelled_dfs)
    )
    agg_exprs = [F.sum("_row").alias("row_count")] + (
        [F.sum("_sum").alias(amount)] if amount else []
    )
    counts_df = (
        union_all([zero_counts_df, *tagged_dfs]).groupBy("_part").agg(*agg_exprs)
    )
    label_cols = [
        lit(list(values))[col("_part")].cast(field.dataType).alias(field.name)
        for field, values in zip(
            StructType.fromDDL(label_schema),
            zip(*(labels for labels, _ in labelled_dfs)),
        )
    ]
    return counts_df.select(*label_cols, *counts_df.columns[1:])


def create_status_df(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few job status records. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
