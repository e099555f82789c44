"""Exactly-once sinks that write micro-batches to warehouse tables."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiffinhouse.sources.tables import Table
from tiffinhouse.sources.upkeep import compact
from tiffinhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COMPACT_EVERY_BATCHES = 100


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[str],
    handler: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Return a checkpointed writer that calls ``handler`` with each micro-batch and its batch tag.

    Spark replays the last batch if it stopped before committing it. The tag is stable across replays and
    unique across checkpoints, so a table that records it can detect a replay.

    ``tables`` lists the tables that ``handler`` writes. The checkpoint is named after the first, and all are
    compacted periodically, since each batch may add a small folder.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}/{batch_id}")
        if (batch_id + 1) % COMPACT_EVERY_BATCHES == 0:
            for name in tables:
                compact(warehouse.table(name))

    checkpoint_path = warehouse.path("_checkpoints", tables[0])
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)


def is_batch_committed(table: Table, batch_tag: str) -> bool:
    """Return whether ``batch_tag`` is the last batch tag committed to the table."""
    return table.notes.get("batch_tag") == batch_tag


def idempotent_update_writer(
    stream: DataFrame, warehouse: Warehouse, name: str, update_fn: Callable[..., Table]
) -> DataStreamWriter:
    """Return a writer that calls ``update_fn(table, batch_df, **notes)`` once per batch.

    ``update_fn`` must commit the notes so that replayed batches can be detected.
    """

    def update_if_uncommitted(batch_df: DataFrame, batch_tag: str) -> None:
        table = warehouse.table(name)
        if is_batch_committed(table, batch_tag):
            # The table is up to date, but stateful operators commit their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            update_fn(table, batch_df, batch_tag=batch_tag)

    return for_each_batch(stream, warehouse, [name], update_if_uncommitted)


def idempotent_append_writer(
    stream: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Return a writer that appends each batch to a table exactly once, creating the table if needed."""
    warehouse.table(name).create(stream.schema)
    return idempotent_update_writer(stream, warehouse, name, Table.append)


def run_available_now(*writers: DataStreamWriter) -> list[StreamingQuery]:
    """Run writers concurrently until they have processed all available data, then stop them.

    Log a warning with the number of late rows that stateful operators dropped due to the watermark.
    """
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
            state_operators = (
                operator
                for progress in query.recentProgress
                for operator in progress.stateOperators
            )
            if num_dropped := sum(
                operator.numRowsDroppedByWatermark for operator in state_operators
            ):
                log.warning(
                    "stream %s dropped %d row(s) that came later than its lateness allows",
                    query.id,
                    num_dropped,
                )
    finally:
        for query in queries:
            query.stop()
    return queries


def to_event_time(ntz_col: str) -> Column:
    """Interpret a TIMESTAMP_NTZ column as UTC, ignoring the session time zone, since watermarks require TIMESTAMP."""
    return expr(
        f"timestamp_seconds(bigint({ntz_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires the 'update' output mode.

    ``dropDuplicates`` would shuffle every copy of a row to one task; an aggregation combines duplicates map-side.
    In a stream, the current timestamp is the batch timestamp and stays the same if the batch is replayed.
    """
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )
