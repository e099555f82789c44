"""Read and write the four JSON extracts loaded by the browser dashboard. Each is a single array of row objects."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    explode,
    format_string,
    from_json,
    lit,
    lower,
    monotonically_increasing_id,
    parse_json,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    transform_keys,
    when,
)

from tiffinhouse.dashboard import panels
from tiffinhouse.dashboard.selection import UNFILTERED, Selection
from tiffinhouse.functions.numbers import EXACT_DECIMAL_TYPE
from tiffinhouse.operators.tally import union_all
from tiffinhouse.session import map_concurrently
from tiffinhouse.sources import files
from tiffinhouse.sources.schemas import DAY, DOUBLE, INTEGER, STRING, LONG, columns
from tiffinhouse.sources.warehouse import Warehouse

EXTRACT_SCHEMAS = {
    "city_revenue": columns(
        month=DAY,
        city=STRING,
        orders=LONG,
        delivered_orders=LONG,
        cancel_rate=DOUBLE,
        gmv=LONG,
        aov=DOUBLE,
    ),
    "delivery_sla": columns(
        city=STRING, order_hour=INTEGER, delivered_orders=LONG, p50=DOUBLE, p90=DOUBLE
    ),
    "restaurant_performance": columns(
        restaurant_id=LONG,
        restaurant_name=STRING,
        city=STRING,
        cuisine=STRING,
        orders=LONG,
        revenue=LONG,
        avg_customer_rating=DOUBLE,
        avg_delivery_min=DOUBLE,
    ),
    "summary_stats": columns(
        total_reviews=LONG, total_restaurants=LONG, total_orders=LONG, total_users=LONG
    ),
}


def build_extracts(
    revenue_df: DataFrame,
    sla_df: DataFrame,
    performance_df: DataFrame,
    counts_df: DataFrame,
) -> dict[str, DataFrame]:
    """Return a DataFrame for each extract, with its rows sorted in output order."""
    return {
        "city_revenue": revenue_df.orderBy(asc_nulls_last("month"), "city"),
        "delivery_sla": sla_df.orderBy("city", asc_nulls_last("order_hour")),
        "restaurant_performance": panels.get_top_restaurants(performance_df)
        .orderBy("revenue_rank")
        .drop("revenue_rank"),
        "summary_stats": counts_df,
    }


def export_marts(warehouse: Warehouse, output_dir: str) -> None:
    """Write the four extracts from the marts and raw tables stored in a warehouse."""
    mart_dfs = map(
        warehouse.read,
        ("mart_city_revenue", "mart_delivery_sla", "mart_restaurant_performance"),
    )
    counts_df = panels.headline_counts(
        *map(
            warehouse.read,
            ("raw_reviews", "raw_restaurants", "raw_orders", "raw_users"),
        )
    )
    write_extracts(warehouse.spark, build_extracts(*mart_dfs, counts_df), output_dir)


def write_extracts(
    spark: SparkSession, extracts: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write ``<name>.json`` for each extract. All are staged first, then each atomically replaces its previous file."""
    staging_dir = files.ManagedFolder(spark, output_dir, "_drafts")

    def stage_extract(name: str) -> str:
        path = files.join(staging_dir.path, name)
        to_json_array(extracts[name]).write.text(path)
        (part_file,) = files.list_names(spark, path)
        return files.join(path, part_file)

    try:
        for name, staged_path in zip(
            extracts, map_concurrently(spark, stage_extract, extracts)
        ):
            files.atomic_replace(spark, staged_path, _extract_path(output_dir, name))
    finally:
        staging_dir.discard()


def to_json_array(df: DataFrame) -> DataFrame:
    """Serialize an extract to a single row holding a JSON array, preserving row order and null fields.

    Extracts hold only the top cities by month or hour, or the top restaurants, so they do not grow with order volume.
    """
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    indexed_df = df.select(
        struct(monotonically_increasing_id(), row_json.alias("object")).alias("row")
    )
    return indexed_df.select(
        format_string(
            "[%s]", array_join(sort_array(collect_list("row"))["object"], ",\n")
        )
    )


def read_extract(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    """Read an extract and cast it to its schema, matching JSON keys case-insensitively."""
    json_objects = from_json(
        "value", "array<map<string, string>>", {"mode": "FAILFAST"}
    )
    fields = transform_keys("object", lambda key, _: lower(key))
    return (
        _read_extract_text(spark, extract_dir, name)
        .select(explode(json_objects).alias("object"))
        .select(
            [
                fields[field.name].cast(field.dataType).alias(field.name)
                for field in EXTRACT_SCHEMAS[name]
            ]
        )
    )


def compute_figures_from_extracts(
    spark: SparkSession, extract_dir: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Compute the dashboard metrics using only the four extract files."""
    return panels.all_figures(
        *(read_extract(spark, extract_dir, name) for name in EXTRACT_SCHEMAS), selection
    )


def describe_extracts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Profile each field of the extract files: object count, null count, numeric sum and string min/max."""
    documents_df = union_all(
        _read_extract_text(spark, extract_dir, name).withColumn(
            "extract_name", lit(name)
        )
        for name in EXTRACT_SCHEMAS
    )
    json_objects = parse_json("value").cast("array<map<string, variant>>")
    field_type = schema_of_variant("field")
    string_value = when(field_type == "STRING", col("field").cast("string"))
    return (
        documents_df.select("extract_name", explode(json_objects).alias("object"))
        .select("extract_name", explode("object").alias("field_name", "field"))
        .groupBy("extract_name", "field_name")
        .agg(
            count("*").alias("objects"),
            count_if(field_type == "VOID").alias("null_values"),
            F.sum(
                when(field_type != "STRING", col("field").try_cast(EXACT_DECIMAL_TYPE))
            )
            .cast("double")
            .alias("number_sum"),
            F.min(string_value).alias("min_text"),
            F.max(string_value).alias("max_text"),
        )
    )


def _extract_path(extract_dir: str, name: str) -> str:
    return files.join(extract_dir, f"{name}.json")


def _read_extract_text(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    path = _extract_path(extract_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"the dashboard extract {name} is missing: {path}")
    return spark.read.text(files.escape_glob(path), wholetext=True)
