"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import get_sample_dir

NEEDS_TOKENIZER = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR to the tokenizers"
)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two Words",
    "ÉCOLE école İstanbul ΣΟΦΟΣ straße",
    "no break and\u0085other\x1cblanks stay inside words",
    "nul\x00byte, 🍛 emoji and 漢字 #*$%&|<>",
    "x" * 5000,
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the columns in ``names``, plus ones that collide with the operators' temporary columns or need quoting."""
    default_names = (
        "id",
        "key",
        "hash",
        "version",
        "count",
        "_fields0",
        "_salt0",
        "_lines0",
        "_plan0",
        "_place0",
        "a.b",
    )
    return docs.withColumns({name: lit("extra") for name in (*default_names, *names)})


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def make_random_text(n_words: int, seed: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    table = parquet.read_table(
        f"{get_sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))
