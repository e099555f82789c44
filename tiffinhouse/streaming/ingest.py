"""Streaming ingestion of CSV files from a landing folder."""

from pyspark.sql.functions import col, format_string, localtimestamp, raise_error, when
from pyspark.sql.streaming import DataStreamWriter

from tiffinhouse.sources import csv_records, files
from tiffinhouse.sources.csv_records import FILE, OK, OUTCOME
from tiffinhouse.sources.schemas import FEED_SCHEMAS, TIMESTAMPED_FEEDS
from tiffinhouse.sources.warehouse import Warehouse
from tiffinhouse.streaming.sinks import idempotent_append_writer

# By default Spark ignores a file whose modification time is a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


def ingest_feed(
    warehouse: Warehouse, landing_dir: str, feed: str, strict: bool = True, **options
) -> DataStreamWriter:
    """Append each new file of a feed to its raw table exactly once.

    When ``strict``, a bad record fails its batch. Neither that batch nor later ones are committed until
    the file is fixed, because every restart replays the same batch. Otherwise bad records are skipped.
    ``options`` are the same as for ``csv_records.read_fields``; ``multiLine=False`` makes large files splittable.
    """
    schema = FEED_SCHEMAS[feed]
    folder = files.ensure_folder(warehouse.spark, files.join(landing_dir, feed))
    raw_df = (
        warehouse.spark.readStream.schema(csv_records.field_schema(schema.names))
        .options(
            **csv_records.dialect(**options),
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=True,
        )
        .csv(files.escape_glob(folder))
    )
    records = csv_records.judge_records(
        csv_records.with_file(raw_df), schema, options.get("sep", ",")
    )
    if strict:
        bad_record_error = raise_error(
            format_string("bad record (%s) in %s", OUTCOME, FILE)
        )
        records = records.withColumn(
            OUTCOME, when(col(OUTCOME) == OK, OK).otherwise(bad_record_error)
        )
    valid_df = csv_records.good_records(records)
    if feed in TIMESTAMPED_FEEDS:
        valid_df = valid_df.withColumn("loaded_at", localtimestamp())
    return idempotent_append_writer(valid_df, warehouse, f"raw_{feed}")
