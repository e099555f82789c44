"""Tests for SimHash and connected components, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    get_sample_dir,
    settings,
)
from tests.llm.corpus import (
    NO_BROADCAST,
    EDGE_CASE_TEXTS,
    SMALL_ARROW_BATCHES,
    ascii_lower,
    make_df,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tiffinhouse.llm import simhash
from tiffinhouse.llm.components import STAR_SCHEMA, merge_components
from tiffinhouse.llm.queries import near_duplicate_groups
from tiffinhouse.llm.simhash import SimHashSettings


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_fingerprint_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_sample_documents_match_brute_force_groups(spark):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_fingerprint_groups(fingerprints).items()
    ]
    assert_same_rows(
        near_duplicate_groups(spark, get_sample_dir("sf0.01")).collect(), expected
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = make_random_text(250_000, 1)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "two\n\nWORDS ", long_text, f"{long_text} more"])
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), component_id)
        for doc_id, component_id in reference_fingerprint_groups(fingerprints).items()
    ]
    assert [component_id for _, _, component_id in expected] == [
        0,
        0,
        0,
        0,
        4,
        5,
        6,
        7,
        8,
        9,
        5,
        11,
        11,
    ]
    result_df = simhash.find_near_duplicates(
        with_conflicting_columns(
            make_df(spark, [*rows, rows[4], (None, "")]), "fingerprint"
        )
    )
    assert_same_rows(result_df.collect(), [*expected, expected[4], (None, 0, None)])


@pytest.mark.parametrize("distance, part_size", [(0, 512), (3, 512), (3, 16), (6, 64)])
def test_finds_all_matches_in_skewed_buckets(spark, distance, part_size):
    rng = random.Random(distance)
    values = []
    for n_mutable_bits in (16, 24, 64, 64, 64):
        cluster = [rng.getrandbits(64)]
        for _ in range(120):
            flipped_bits = rng.sample(
                range(64 - n_mutable_bits, 64), rng.randrange(distance + 3)
            )
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        values += cluster
    fingerprints = dict(zip(rng.sample(range(-9999, 9999), len(values)), values))
    fingerprints_df = make_df(
        spark,
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
        "id long, fingerprint long",
    )
    with settings(spark, NO_BROADCAST | SMALL_ARROW_BATCHES if part_size == 16 else {}):
        result_df = simhash.group_fingerprints(
            fingerprints_df, SimHashSettings(max_distance=distance, part_size=part_size)
        )
        assert dict(
            collect_sorted_rows(result_df, "id", "component_id")
        ) == reference_fingerprint_groups(fingerprints, distance)


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_anchor_mask_excludes_all_differing_bytes(distance):
    masks = SimHashSettings(max_distance=distance).anchor_masks()
    for positions in combinations(range(8), distance):
        assert any(
            not mask & sum(1 << 8 * position for position in positions)
            for mask in masks
        )


def test_merges_long_chains_and_hubs_across_many_small_tasks(spark):
    edges = (
        [(node + 1, node) for node in range(400)]
        + [(5000, node) for node in range(1000, 1300)]
        + [(701, 700)]
    )
    stars_df = make_df(
        spark, [(node, min(edge)) for edge in edges for node in edge], STAR_SCHEMA
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert (
        dict(collect_sorted_rows(merge_components(stars_df, edges_per_task=100)))
        == expected
    )


@pytest.mark.parametrize("config", [{}, NO_BROADCAST])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, config):
    rows = [
        (3, make_random_text(50, 1)),
        (2, make_random_text(50, 1)),
        (2, make_random_text(50, 1)),
        (5, make_random_text(50, 2)),
        (None, make_random_text(50, 1)),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows), "component_id")
    with settings(spark, config):
        deduplicated_df = simhash.drop_near_duplicates(docs_df)
        assert deduplicated_df.columns == docs_df.columns
        assert collect_sorted_rows(deduplicated_df, "doc_id", "component_id") == [
            (None, "extra"),
            (2, "extra"),
            (5, "extra"),
        ]


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = simhash.drop_near_duplicates(
        make_df(
            spark, [(doc_id, make_random_text(50, doc_id % 3)) for doc_id in range(5)]
        )
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (1,), (2,)]
    assert "hashpartitioning" not in get_executed_plan(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(make_df(spark, [])).collect() == []
