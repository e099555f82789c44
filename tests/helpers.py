"""Helpers for building small test tables and comparing results."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tiffinhouse import presets
from tiffinhouse.cli import discover_queries
from tiffinhouse.sources.schemas import TABLE_SCHEMAS

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "timestamp": datetime.fromisoformat,
}
_REQUIRED_DEFAULTS = {
    "loaded_at": "2024-06-01",
    "enriched_at": "2024-06-01",
    "called_at": "2024-06-01",
    "model": "earlier",
}
_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'. Skip the test if TEST_DATA_DIR is unset."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def get_sample_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name, with preset options applied where defined."""
    return {
        name: getattr(presets, name, query)
        for name, query in discover_queries().items()
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pyarrow.Table:
    """Build an input table from partial rows, parsing ISO dates and times. Omitted columns get a default or null."""
    schema = TABLE_SCHEMAS[table_name]
    records = []
    for row in rows:
        assert set(row) <= set(schema.names), set(row) - set(schema.names)
        values = {
            field.name: row.get(field.name, _REQUIRED_DEFAULTS.get(field.name))
            for field in schema
        }
        for field in schema:
            if (
                isinstance(values[field.name], str)
                and field.dataType.typeName() in _PARSERS
            ):
                values[field.name] = _PARSERS[field.dataType.typeName()](
                    values[field.name]
                )
        records.append(values)
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_data_dir(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given rows to a data directory and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        parquet.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=nulls_first,
    )


def nulls_first(row: tuple) -> tuple:
    """Return a sort key that orders None before other values."""
    return tuple((value is not None, value) for value in row)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            return nulls_first(
                tuple(
                    round(value, 6) if isinstance(value, float) else value
                    for value in row
                )
            )

        return sorted(map(tuple, rows), key=sort_key)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or (
            len(row) == len(expected_row) and all(map(values_match, row, expected_row))
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as a DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, _SQL_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result_df.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_same_rows(result_df.collect(), expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the shuffle bytes written by a local session while running ``job``."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the number of input rows read while running ``job``."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration inside a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
