"""A distributed pair of Bloom filters for detecting candidate duplicate hashes at any scale.

Each hash sets four bits of one 64-bit word in the seen-once filter; bits that were already set are also set in the
seen-twice filter. Filter pairs merge losslessly, so each task builds its own. Filters are stored as DataFrames of their
non-zero words: no task needs a full filter, and shuffle size scales with the hash count rather than tasks times bits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, expr, lit, shiftright

from tiffinhouse.llm.arrays import find_group_bounds
from tiffinhouse.operators.joins import salted_join
from tiffinhouse.sources.scratch import materialize

# With at most four hashes per word, the false positive rate is about 1 in 200.
HASHES_PER_WORD = 4
# The lowest four nibbles of a hash each select one bit in a 16-bit lane of the word. The other 48 bits select the word.
BITS_PER_HASH = 4

_PAIR_SCHEMA = "word long, once long, twice long"


class DuplicateBloomFilter(NamedTuple):
    """Sparse seen-twice filter of ``n_words`` words, storing ``word`` and ``twice`` for those that can match a hash."""

    words: DataFrame
    n_words: int

    def as_bit_array(self, max_bytes: int) -> np.ndarray | None:
        """Fold the filter into a dense array sized for its duplicates, or return None if that exceeds ``max_bytes``."""
        size = _filter_size_in_words(self.words.count())
        if 8 * size > max_bytes:
            return None
        folded_df = self.words.groupBy((col("word") % size).alias("word")).agg(
            bit_or("twice").alias("twice")
        )
        folded_table = folded_df.toArrow()
        bits = np.zeros(size, np.int64)
        bits[folded_table["word"].to_numpy()] = folded_table["twice"].to_numpy()
        return bits

    def suspects_among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``hash`` may be a duplicate. Uses a join, so no task has to hold the full filter."""
        joined_df = salted_join(
            df.withColumn("word", _word_index(self.n_words)),
            self.words,
            "word",
            unique=True,
        )
        return joined_df.filter(
            col("twice").bitwiseAND(_bit_mask()) == _bit_mask()
        ).select(*df.columns)


def build_duplicate_filter(df: DataFrame) -> DuplicateBloomFilter:
    """Build both filters over the ``hash`` column of a materialized DataFrame. There are no false negatives."""
    n_words = _filter_size_in_words(df.count())
    masks_df = df.select(
        _word_index(n_words).alias("word"),
        _bit_mask().alias("once"),
        lit(0).cast("long").alias("twice"),
    )
    partial_df = masks_df.sortWithinPartitions("word").mapInArrow(
        _merge_sorted_batches, _PAIR_SCHEMA
    )
    merged_df = (
        partial_df.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(_merge_sorted_batches, _PAIR_SCHEMA)
    )
    return DuplicateBloomFilter(
        materialize(merged_df.filter(bit_count("twice") >= BITS_PER_HASH).drop("once")),
        n_words,
    )


def might_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the signed 64-bit hashes whose bits are all set in ``DuplicateBloomFilter.as_bit_array``."""
    masks = np.bitwise_or.reduce(
        [1 << (16 * lane + (hashes >> 4 * lane & 15)) for lane in range(BITS_PER_HASH)]
    )
    return bits[hashes >> 16 & len(bits) - 1] & masks == masks


def _filter_size_in_words(n_hashes: int) -> int:
    """Return the word count as a power of two, so that a filter can be folded into a smaller one."""
    return 1 << (n_hashes // HASHES_PER_WORD).bit_length()


def _word_index(n_words: int) -> Column:
    return shiftright("hash", 16).bitwiseAND(n_words - 1)


def _bit_mask() -> Column:
    bit_exprs = (
        f"shiftleft(1L, {16 * lane} + int(shiftright(hash, {4 * lane}) & 15))"
        for lane in range(BITS_PER_HASH)
    )
    return expr(" | ".join(bit_exprs))


def _merge_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted batches to one row per word. A batch's last word is carried over, as it may continue in the next."""
    carryover = []
    for batch in filter(len, batches):
        merged = _merge_words(pa.concat_batches([*carryover, batch]))
        yield merged[:-1]
        carryover = [merged[-1:]]
    yield from carryover


def _merge_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each word's rows with a segmented prefix scan. The stride doubles, so merged ranges never overlap."""
    words, once, twice = (column.to_numpy().copy() for column in batch.columns)
    stride = 1
    while len(src := np.flatnonzero(words[stride:] == words[:-stride])):
        dst = src + stride
        twice[dst] |= twice[src] | (once[src] & once[dst])
        once[dst] |= once[src]
        stride *= 2
    last_indices = find_group_bounds(words)[1:] - 1
    return pa.record_batch(
        [words[last_indices], once[last_indices], twice[last_indices]],
        schema=batch.schema,
    )
