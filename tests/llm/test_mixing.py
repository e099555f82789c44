"""Tests for source mixing: target sizes, sampling rates and copy counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    get_sample_dir,
    settings,
)
from tests.llm.corpus import (
    NO_BROADCAST,
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tiffinhouse.llm import mixing
from tiffinhouse.llm.queries import plan_source_mix, source_mix

SOURCE_SCHEMA = "source string, source_size long, weight double"


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        uncapped = weights.keys() - targets
        per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        if not (
            over_cap := [
                source
                for source in uncapped
                if per_weight * weights[source] > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: per_weight * weights[source] for source in uncapped
            }
        targets |= {source: 3.0 * sizes[source] for source in over_cap}


def test_sampled_source_sizes_are_close_to_targets(spark):
    rows = read_sample_rows("documents", "doc_id", "source", "text", scale="sf0.1")
    docs = {
        doc_id: (source, len(split_on_whitespace(text)))
        for doc_id, source, text in rows
    }
    sizes = Counter()
    sampled_sizes = Counter()
    variance = Counter()
    for source, size in docs.values():
        sizes[source] += size
    targets = reference_targets(sizes)
    result = source_mix(spark, get_sample_dir("sf0.1")).collect()
    assert sorted(row.doc_id for row in result) == sorted(docs)
    for row in result:
        source, size = docs[row.doc_id]
        rate = targets[source] / sizes[source]
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row.copies in (math.floor(rate), math.ceil(rate))
            and row.taken == size * row.copies
        )
        sampled_sizes[source] += row.taken
        variance[source] += size**2 * (rate % 1) * (1 - rate % 1)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 4 * math.sqrt(variance[source])
        for source in sizes
    )


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    rows = [
        ("a", 10, 1.0),
        ("b", 100, 1.0),
        ("c", 445, 1.0),
        ("d", 445, 1.0),
        ("e", 0, 1.0),
        ("f", 0, None),
    ]
    plan = mixing.plan_mix(make_df(spark, rows, SOURCE_SCHEMA)).select(
        "source", "target", "rate"
    )
    downsampled = [(source, 335.0, 335 / 445) for source in "cd"]
    assert_same_rows(
        plan.collect(),
        [
            ("a", 30.0, 3.0),
            ("b", 300.0, 3.0),
            *downsampled,
            ("e", 0.0, 0.0),
            ("f", 0.0, 0.0),
        ],
    )
    assert (
        collect_sorted_rows(
            mixing.plan_mix(make_df(spark, rows[:4], SOURCE_SCHEMA), budget_share=9),
            "rate",
        )
        == [(3.0,)] * 4
    )


def test_assigns_weights_in_code_point_order_with_nulls_last_across_partitions(spark):
    names = sorted(["", "B", "a", "é", "￿", "🍛", *(f"s{i}" for i in range(200))])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weighted_df = mixing.assign_weights_round_robin(
            make_df(spark, zip([None, *reversed(names)]), "source string"), (1, 2, 3)
        )
    assert dict(weighted_df.collect()) == {
        name: rank % 3 + 1 for rank, name in enumerate([*names, None])
    }


def test_copy_counts_follow_sampling_rate_regardless_of_physical_plan(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, null, string(id % 3)) AS source"
    )
    rates = [(None, 1, 1.0, 2.25), ("1", 1, 1.0, 0.5)]
    plan = make_df(
        spark, rates, "source string, source_size long, target double, rate double"
    )
    mixed_rows = collect_sorted_rows(mixing.mix_sources(docs, plan))
    assert Counter(source for _, source in mixed_rows) == pytest.approx(
        {None: 22_500, "1": 5000}, abs=200
    )
    assert collect_sorted_rows(mixing.mix_sources(docs, plan, seed=1)) != mixed_rows
    with settings(spark, NO_BROADCAST):
        assert (
            collect_sorted_rows(mixing.mix_sources(docs.repartition(5, "doc_id"), plan))
            == mixed_rows
        )


def test_chooses_seed_with_smallest_sampling_error_per_source(spark):
    rows = [(doc_id, [None, "a", "b"][doc_id % 3], doc_id**2) for doc_id in range(60)]
    docs = make_df(
        spark, [*rows, (60, "a", None)], "doc_id long, source string, size long"
    )
    size = col("size")
    plan = mixing.plan_mix(
        mixing.assign_weights_round_robin(
            mixing.compute_source_sizes(docs, size), (1, 2, 4)
        )
    )

    def compute_errors(mix_plan, seed: int = 0) -> dict:
        by_source = mixing.count_copies(docs, mix_plan, seed).groupBy("source")
        return dict(
            by_source.agg(
                F.abs(F.sum(size * col("copies")) - F.max("target"))
            ).collect()
        )

    errors_per_seed = [compute_errors(plan, seed) for seed in (5, 6, 7)]
    min_errors = {
        source: min(errors[source] for errors in errors_per_seed)
        for source in (None, "a", "b")
    }
    assert (
        compute_errors(mixing.choose_seeds(docs, plan, size, (5, 6, 7))) == min_errors
        and min_errors not in errors_per_seed
    )


def test_sizes_and_mixes_edge_case_rows_preserving_columns(spark):
    texts = [*EDGE_CASE_TEXTS, make_random_text(200_000, 1)]
    rows = [
        (doc_id, text, [None, "", "b"][doc_id % 3]) for doc_id, text in enumerate(texts)
    ]
    rows += [rows[5], (None, "no id", "b"), (50, None, "wordless")]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, source string"),
        "rate",
        "copies",
        "size",
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    plan = plan_source_mix(docs, mixing.word_count())
    assert dict(plan.select("source", "target").collect()) == pytest.approx(
        reference_targets(sizes)
    )
    mixed_df = mixing.mix_sources(docs, plan)
    assert mixed_df.columns == docs.columns and set(
        collect_sorted_rows(mixed_df, "rate")
    ) == {("extra",)}
    copy_counts = collect_sorted_rows(
        mixing.count_copies(docs, plan), "doc_id", "copies"
    )
    assert collect_sorted_rows(mixed_df, "doc_id") == [
        (doc_id,) for doc_id, copies in copy_counts for _ in range(copies)
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], "doc_id long, text string, source string")
    assert (
        mixing.mix_sources(docs, plan_source_mix(docs, mixing.word_count())).collect()
        == []
    )
