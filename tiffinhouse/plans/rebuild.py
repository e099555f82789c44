"""End-to-end full refresh from a set of CSV files to the dashboard extracts, with no declared schema or history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiffinhouse.dashboard.extracts import EXTRACT_SCHEMAS, export_marts, read_extract
from tiffinhouse.operators.tally import count_dataframes
from tiffinhouse.plans.core import build_models, measure_models
from tiffinhouse.plans.ingest import replace_raw_tables
from tiffinhouse.sources.raw import read_raw_tables
from tiffinhouse.sources.warehouse import Warehouse


def rebuild_from_files(
    spark: SparkSession,
    manifest: Mapping[str, Sequence[str]],
    warehouse_dir: str,
    export_dir: str,
    **reader_options
) -> DataFrame:
    """Load each feed's files using their headers, rebuild and validate the core models, and export the four extracts.

    Columns may be in any order and any case, with spaces in place of underscores. A feed with no files keeps its existing
    table, and failed checks only warn. ``reader_options``, such as the separator ``sep``, are passed to the reader. Returns
    one row per stored table and exported file, identified by ``stage`` and ``name``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_stats_df = replace_raw_tables(
        warehouse, manifest, schemas={}, **reader_options
    )
    build_stats_df = measure_models(
        build_models(warehouse, read_raw_tables(spark, warehouse.folder), gated=False)
    )
    export_marts(warehouse, export_dir)
    export_stats_df = count_dataframes(
        [((name,), read_extract(spark, export_dir, name)) for name in EXTRACT_SCHEMAS],
        "name string",
    )
    return (
        load_stats_df.selectExpr(
            "'load' AS stage",
            "'raw_' || table_name AS name",
            "row_count",
            "column_names",
            "null_cells",
        )
        .unionByName(
            build_stats_df.filter("kind = 'table'").selectExpr(
                "'build' AS stage", "model AS name", "row_count", "total"
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            export_stats_df.withColumn("stage", lit("export")), allowMissingColumns=True
        )
    )
