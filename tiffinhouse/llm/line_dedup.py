"""Cross-document line deduplication: remove shared lines, such as menus and footers, from all but one document.

A pair of Bloom filters selects candidate duplicate lines. Only the candidates are shuffled by their text, to confirm
duplicates exactly and choose the document that retains each, so false positives cost time but never affect the result.
The indices of the lines to drop are then joined back to their documents on the id. Spark broadcasts them if they are
small enough, and otherwise shuffles each document once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tiffinhouse.functions.columns import with_pushdown_barrier, unique_column_name
from tiffinhouse.llm.arrays import flatten, hash_strings, find_group_bounds, text_runs
from tiffinhouse.llm.bloom import build_duplicate_filter, might_contain
from tiffinhouse.llm.columns import quoted_col, sanitized_text
from tiffinhouse.operators.joins import salted_join
from tiffinhouse.sources.scratch import materialize, materialized

_LineSelector = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LineDedupRules:
    """Settings for which lines are duplicates, and whether the document with the smallest or largest id retains them.

    A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. A key is a duplicate if it has at
    least ``min_chars`` code points and occurs in at least ``min_docs`` documents. The Bloom filter is broadcast if it
    fits in ``max_broadcast_bytes``, and is otherwise probed by joining the hashes against it. The join gives the same
    result, but shuffles the texts one extra time.
    """

    min_chars: int = 20
    min_docs: int = 2
    keep: Literal["smallest", "largest"] = "smallest"
    max_broadcast_bytes: int = 64 << 20

    def __post_init__(self):
        if self.min_docs < 2 or self.keep not in ("smallest", "largest"):
            raise ValueError(
                "min_docs must be 2 or more, and keep 'smallest' or 'largest'"
            )


def drop_repeated_lines(
    docs: DataFrame,
    rules: LineDedupRules = LineDedupRules(),
    with_counts: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str = "n_chars",
) -> DataFrame:
    """Remove duplicate lines from each text. ``with_counts`` adds ``n_lines`` (before removal) and ``n_dropped``.

    Texts are split on line feeds and the remaining lines are rejoined with them. The document that retains a key keeps
    all its lines with that key. Null or empty text counts as one empty line and is unchanged; a text with every line
    dropped becomes empty. Rows with the same id count as one document. Rows with a null id are ignored and returned
    unchanged. If ``length_col`` exists, it is updated with the new code point count of each modified text.

    Texts of any length are read in full. The count columns replace existing columns with the same names, all other
    columns pass through, and empty input yields empty output.
    """
    texts_df = docs.select(
        quoted_col(id_col).alias("id"), sanitized_text(text_col).alias("text")
    ).filter("id IS NOT NULL")
    # Add a content hash to the join key, so line indices are not applied to a different text with the same id.
    texts_df = texts_df.withColumn("version", xxhash64("text"))
    with materialized(_scan_lines(texts_df, rules)) as hashes_df, materialized(
        _find_duplicate_candidates(texts_df, hashes_df, rules)
    ) as candidates_df:
        drops_df = materialize(_find_lines_to_drop(candidates_df, rules))

    drop_id_col, version_col, drop_indices_col, lines_col = (
        unique_column_name(docs.columns, base_name)
        for base_name in ("loser", "version", "lost", "lines")
    )
    join_condition = (quoted_col(id_col) == col(drop_id_col)) & (
        xxhash64(sanitized_text(text_col)) == col(version_col)
    )
    retained_indices = array_except(
        sequence(lit(0), size(lines_col) - 1), col(drop_indices_col)
    )
    deduped_text = array_join(
        transform(retained_indices, lambda index: col(lines_col)[index]), "\n"
    )
    count_exprs = {
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": coalesce(array_size(drop_indices_col), lit(0)).cast("long"),
    }
    length_exprs = {
        name: when(col(drop_indices_col).isNull(), quoted_col(name)).otherwise(
            length(quoted_col(text_col)).cast(dtype)
        )
        for name, dtype in docs.dtypes
        if name == length_col and dtype in ("int", "bigint")
    }
    return (
        docs.join(
            drops_df.toDF(drop_id_col, version_col, drop_indices_col),
            join_condition,
            "left",
        )
        .withColumn(
            lines_col, with_pushdown_barrier(split(sanitized_text(text_col), "\n"))
        )
        .withColumn(
            text_col,
            when(col(drop_indices_col).isNull(), quoted_col(text_col)).otherwise(
                deduped_text
            ),
        )
        .withColumns(length_exprs | (count_exprs if with_counts else {}))
        .drop(drop_id_col, version_col, drop_indices_col, lines_col)
    )


def _find_duplicate_candidates(
    texts_df: DataFrame, hashes_df: DataFrame, rules: LineDedupRules
) -> DataFrame:
    """Return the keys that the Bloom filter flags as possible duplicates, with their documents and line indices."""
    bloom_filter = build_duplicate_filter(hashes_df)
    bits = bloom_filter.as_bit_array(rules.max_broadcast_bytes)
    if bits is not None:
        broadcast_bits = texts_df.sparkSession.sparkContext.broadcast(bits)
        return _scan_lines(
            texts_df,
            rules,
            lambda _, hashes: might_contain(broadcast_bits.value, hashes),
        )
    candidate_hashes_df = (
        bloom_filter.suspects_among(hashes_df)
        .groupBy("id", "version")
        .agg(collect_set("hash").alias("wanted"))
    )
    joined_df = texts_df.join(candidate_hashes_df, ["id", "version"])
    return _scan_lines(
        joined_df,
        rules,
        lambda chunk, hashes: np.isin(hashes, chunk["wanted"].flatten().to_numpy()),
    )


def _find_lines_to_drop(candidates_df: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Return ``id``, ``version`` and the indices of the lines to drop, for each text that has any."""
    retained_id = F.min("id") if rules.keep == "smallest" else F.max("id")
    duplicates_df = materialize(
        candidates_df.groupBy("hash", col("key").alias("repeated_key"))
        .agg(count_distinct("id").alias("holders"), retained_id.alias("keeper"))
        .filter(col("holders") >= rules.min_docs)
    )
    return (
        salted_join(candidates_df, duplicates_df, "hash", unique=True)
        .filter("key = repeated_key AND id != keeper")
        .groupBy("id", "version")
        .agg(F.flatten(collect_set("lines")))
    )


def _scan_lines(
    texts_df: DataFrame, rules: LineDedupRules, selector: _LineSelector | None = None
) -> DataFrame:
    """Hash each text's distinct keys. With ``selector``, return only the selected hashes, plus key and line indices."""
    schema = (
        f"id {texts_df.schema['id'].dataType.simpleString()}, version long, hash long"
    )
    min_chars = rules.min_chars

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[chunk_slice] for chunk_slice in text_runs(batch["text"])
            ):
                text_indices, keys, line_indices = _distinct_keys(
                    chunk["text"], min_chars
                )
                hashes = hash_strings(keys).view(np.int64)
                result = (
                    chunk.select(["id", "version"])
                    .take(text_indices)
                    .append_column("hash", pa.array(hashes))
                )
                if selector:
                    result = (
                        result.append_column("key", keys)
                        .append_column("lines", line_indices)
                        .filter(selector(chunk, hashes))
                    )
                yield result

    return texts_df.mapInArrow(
        scan_partition,
        f"{schema}, key string, lines array<int>" if selector else schema,
    )


def _distinct_keys(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, pa.Array, pa.ListArray]:
    """Return the text index, key and line indices for each text's distinct keys of at least ``min_chars`` code points."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines, text_indices = flatten(lines_per_text)
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    group_ids = text_indices << 32 | keys.dictionary_encode().indices.to_numpy()
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    sorted_indices = eligible_indices[
        np.argsort(group_ids[eligible_indices], kind="stable")
    ]
    group_bounds = find_group_bounds(group_ids[sorted_indices])
    line_indices = (
        sorted_indices - lines_per_text.offsets.to_numpy()[text_indices[sorted_indices]]
    )
    first_indices = sorted_indices[group_bounds[:-1]]
    return (
        text_indices[first_indices],
        keys.take(first_indices),
        pa.ListArray.from_arrays(group_bounds, line_indices.astype(np.int32)),
    )
