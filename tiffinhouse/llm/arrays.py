"""Vectorized Arrow and NumPy helpers for executor-side chunking, word splitting and hashing."""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are processed in chunks of this size to keep intermediate arrays small.
CHUNK_BYTES = 1 << 20

# An odd multiplier for polynomial hashes modulo 2**64: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most ``budget``. An item over budget gets its own slice."""
    cumulative_costs = np.concatenate([[0], np.cumsum(costs, dtype=np.int64)])
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, side="right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def text_runs(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    return slice_by_budget(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def map_chunks(
    values: Column,
    chunker: Callable[[pa.Array], Iterator[slice]],
    func: Callable[[pa.Array], pa.Array],
    schema: str,
) -> Column:
    """Apply ``func`` in an Arrow UDF to each slice produced by ``chunker``, returning one result per value."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in chunker(batch):
                yield func(batch[chunk_slice])

    return arrow_udf(process_batches, schema)(values)


def map_texts(
    texts: Column, func: Callable[[pa.Array], pa.Array], schema: str
) -> Column:
    """Apply ``map_chunks`` to a column of non-null texts."""
    return map_chunks(texts, text_runs, func, schema)


def flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the items of all lists in order, and the index of each item's parent list."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), np.diff(lists.offsets.to_numpy())
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words in order and the index of each word's source text."""
    words, text_indices = flatten(pc.ascii_split_whitespace(texts))
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), text_indices[is_non_empty]


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + HASH_BASE
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def find_group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive rows with equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[positions] == targets, positions, -1)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that rows with the same key are never split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_group_bounds(combined[key].to_numpy())[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
