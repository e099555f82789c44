"""Near-duplicate detection using SimHash fingerprints and a byte-position inverted index with count filtering.

Fingerprints that differ in at most d bits share at least 8 - d of their 8 bytes. The index is keyed by
(position, byte). Scanning its posting lists counts the bytes that each pair shares; pairs that reach the minimum become
candidates and are verified by their exact Hamming distance.

A single index over the whole corpus would have posting lists of 1/256 of the corpus, and so compare a fixed fraction of
all pairs. It is therefore partitioned into cells of fingerprints that agree on a few anchor bytes, chosen so that every
pair that can reach the minimum shares at least one cell. Identical fingerprints are deduplicated and oversized cells
are split into tiles, so task size does not grow with the number of exact duplicates and no match is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tiffinhouse.functions.columns import unique_column_name
from tiffinhouse.llm.arrays import (
    hash_strings,
    map_texts,
    concat_ranges,
    find_group_bounds,
    slice_by_budget,
    split_words,
    rebatch_by_key,
)
from tiffinhouse.llm.columns import quoted_col, sanitized_text
from tiffinhouse.llm.components import (
    STAR_SCHEMA,
    find_local_components,
    merge_components,
)
from tiffinhouse.operators.joins import salted_join
from tiffinhouse.operators.partitions import repartition_by_keys
from tiffinhouse.operators.ranking import top_k_per_group
from tiffinhouse.sources.scratch import materialize

_PAIRS_PER_STEP = 1 << 19
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash fingerprinting and matching.

    Shingles of ``shingle_words`` words are hashed using XXH64 with ``seed``. Two fingerprints match if their Hamming
    distance is at most ``max_distance``.

    A cell with more than ``part_size`` fingerprints is split into parts of about that size, and each pair of parts
    forms a tile. This affects task size only, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    part_size: int = 512

    def __post_init__(self):
        if not 0 <= self.max_distance <= 7:
            raise ValueError(
                "max_distance must be from 0 to 7; beyond that, near fingerprints need share no byte"
            )

    @property
    def min_shared_bytes(self) -> int:
        """The minimum number of byte positions at which two matching fingerprints agree."""
        return 8 - self.max_distance

    @property
    def anchor_bytes(self) -> int:
        """The number of shared bytes guaranteed to fall within the same half of the fingerprint."""
        return (self.min_shared_bytes + 1) // 2

    def anchor_masks(self) -> list[int]:
        """Return a signed 64-bit mask for each combination of ``anchor_bytes`` positions within either half."""
        combos = [
            combo
            for half in (range(4), range(4, 8))
            for combo in combinations(half, self.anchor_bytes)
        ]
        return [
            int.from_bytes(
                [255 * (pos in combo) for pos in range(8)], "little", signed=True
            )
            for combo in combos
        ]


def fingerprint(
    text_col: str = "text", settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute the SimHash of the full text as a signed long.

    A bit is set if it is set in more than half of the shingle hashes. Text is split on ASCII whitespace and A-Z is
    lowercased. Repeated shingles count once per occurrence. A text shorter than ``shingle_words`` words is a single
    shingle, and a null text or one without words has fingerprint zero.
    """
    return map_texts(
        sanitized_text(text_col), partial(_fingerprint_chunk, settings=settings), "long"
    )


def find_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Texts without words are matched like any other. Duplicate rows are preserved. A row with a null id matches nothing
    and has a null component. Texts are never truncated, no other column is read, and empty input gives empty output.
    """
    fingerprints = docs.select(
        quoted_col(id_col).cast("long").alias("id"),
        fingerprint(text_col, settings).alias("fingerprint"),
    )
    return group_fingerprints(materialize(fingerprints), settings).withColumnRenamed(
        "id", id_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component, and all rows with a null id.

    If several rows share an id, the one whose text sorts last is kept. Only dropped or duplicated ids are joined back
    to the documents, so texts are shuffled only if there are too many of those ids for Spark to broadcast. All columns
    are preserved regardless of their names, and empty input gives empty output.
    """
    key_col = unique_column_name(docs.columns, "id")
    rank_col = unique_column_name(docs.columns, "place")
    components = find_near_duplicates(
        docs.filter(quoted_col(id_col).isNotNull()), settings, id_col, text_col
    )
    flagged_ids = materialize(
        components.groupBy(quoted_col(id_col).alias(key_col))
        .agg(
            bool_or(quoted_col(id_col) == col("component_id")).alias("stays"),
            count("*").alias("n_rows"),
        )
        .filter("NOT stays OR n_rows > 1")
        .drop("n_rows")
    )
    keyed_docs = docs.withColumn(key_col, quoted_col(id_col).cast("long"))
    duplicate_ids = flagged_ids.filter("stays").select(key_col)
    unique_docs = salted_join(
        keyed_docs, flagged_ids.select(key_col), key_col, "left_anti"
    ).drop(key_col)
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_docs = salted_join(keyed_docs, duplicate_ids, key_col, "left_semi")
    return unique_docs.union(
        top_k_per_group(
            duplicate_docs, [key_col], [quoted_col(text_col).desc()], 1, rank_col
        ).drop(key_col, rank_col)
    )


def group_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``id`` and ``fingerprint``."""
    nodes = materialize(
        fingerprints.filter("id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node"))
    )
    tiles = repartition_by_keys(
        _assign_tiles(nodes, settings), "tile"
    ).sortWithinPartitions("tile", "fingerprint")
    components = merge_components(
        tiles.mapInArrow(partial(_find_edges_in_tiles, settings=settings), STAR_SCHEMA)
    )
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node")
    )
    labelled = salted_join(
        fingerprints,
        materialize(labels.toDF("fingerprint", "label")),
        "fingerprint",
        "left",
    )
    return labelled.select(
        "id",
        "fingerprint",
        when(col("id").isNotNull(), col("label")).alias("component_id"),
    )


def _fingerprint_chunk(texts: pa.Array, settings: SimHashSettings) -> pa.Array:
    words, word_text_idx = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(word_text_idx, minlength=len(texts))
    n_shingles = np.maximum(n_words - settings.shingle_words + 1, n_words > 0)
    text_ends = np.cumsum(n_words)
    starts = concat_ranges(text_ends - n_words, n_shingles)
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    word_positions = (starts + offset for offset in range(settings.shingle_words))
    shingle_tokens = (
        words.take(pa.array(pos, mask=pos >= text_ends[text_idx]))
        for pos in word_positions
    )
    shingles = pc.binary_join_element_wise(
        *shingle_tokens, pa.scalar(" ", words.type), null_handling="skip"
    )

    bit_counts = [
        np.bincount(text_idx << 8 | byte, minlength=len(texts) << 8).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in _split_into_bytes(hash_strings(shingles, settings.seed))
    ]
    bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _assign_tiles(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return one row per fingerprint, anchor ``mask`` and ``tile``. Any two fingerprints in a cell share a tile."""
    cells = nodes.withColumn(
        "mask", explode(lit(settings.anchor_masks()).cast("array<long>"))
    ).withColumn("cell", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))))
    part_counts = cells.groupBy("cell").agg(
        ceil(count("*") / settings.part_size).alias("parts")
    )
    n_parts = coalesce("parts", lit(1))
    part_id = pmod(xxhash64("fingerprint"), n_parts)
    other_parts = when(n_parts == 1, array(part_id)).otherwise(
        array_remove(sequence(lit(0), n_parts - 1), part_id)
    )
    tile = xxhash64("cell", least(part_id, "other"), greatest(part_id, "other"))
    return (
        salted_join(cells, materialize(part_counts.filter("parts > 1")), "cell", "left")
        .withColumn("other", explode(other_parts))
        .select(tile.alias("tile"), "mask", "fingerprint", "node")
    )


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    """Yield matches as star graphs, with one row per matched fingerprint regardless of the number of pairs."""
    for batch in rebatch_by_key(batches, "tile"):
        bounds = find_group_bounds(batch["tile"].to_numpy())
        tile_sizes = np.diff(bounds)
        for chunk in slice_by_budget(
            tile_sizes * (tile_sizes - 1) // 2, _PAIRS_PER_STEP
        ):
            rows = batch[bounds[chunk.start] : bounds[chunk.stop]]
            masks, fingerprints, nodes = (
                rows[name].to_numpy() for name in ("mask", "fingerprint", "node")
            )
            left, right = _find_candidate_pairs(
                fingerprints, masks, tile_sizes[chunk], settings
            )
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= settings.max_distance
            )
            yield find_local_components(nodes[left[is_match]], nodes[right[is_match]])


def _find_candidate_pairs(
    fingerprints: np.ndarray,
    masks: np.ndarray,
    tile_sizes: np.ndarray,
    settings: SimHashSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the count filter to consecutive tiles. Each row has one counter for every later row in its tile."""
    rows = np.arange(len(fingerprints))
    tiles = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    n_counters = np.cumsum(tile_sizes)[tiles] - rows - 1
    counter_offsets = np.cumsum(n_counters) - n_counters
    shared_bytes = np.full(n_counters.sum(), settings.anchor_bytes, np.uint8)

    for byte_values, mask_bytes in zip(
        _split_into_bytes(fingerprints), _split_into_bytes(masks)
    ):
        terms = tiles << 8 | byte_values
        postings = rows[mask_bytes == 0]
        postings = postings[np.argsort(terms[postings], kind="stable")]
        bounds = find_group_bounds(terms[postings])
        next_idx = np.arange(1, len(postings) + 1)
        n_following = np.repeat(bounds[1:], np.diff(bounds)) - next_idx
        left = np.repeat(postings, n_following)
        right = postings[concat_ranges(next_idx, n_following)]
        shared_bytes[counter_offsets[left] + right - left - 1] += 1

    candidates = np.flatnonzero(shared_bytes >= settings.min_shared_bytes)
    left = np.searchsorted(counter_offsets, candidates, side="right") - 1
    return left, candidates - counter_offsets[left] + left + 1


def _split_into_bytes(values: np.ndarray) -> np.ndarray:
    """Split 64-bit values into eight rows of bytes, least significant first."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T
