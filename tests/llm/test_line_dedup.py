"""Tests for line deduplication and its Bloom filters."""

import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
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
    with_conflicting_columns,
)
from tiffinhouse.llm import bloom, line_dedup
from tiffinhouse.llm.line_dedup import LineDedupRules, drop_repeated_lines
from tiffinhouse.llm.queries import LINE_DEDUP_RULES, deduplicated_lines
from tiffinhouse.sqlfiles import load_sql

FOOTER = "Subscribe to our weekly letter"


def reference_line_dedup(rows: list[tuple], rules: LineDedupRules) -> list[tuple]:
    def normalise(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)] |= {doc_id} - {None}

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalise(line)]
        if (
            doc_id is None
            or len(normalise(line)) < rules.min_chars
            or len(doc_ids) < rules.min_docs
        ):
            return True
        return doc_id == (min if rules.keep == "smallest" else max)(doc_ids)

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def make_mixed_rows() -> list[tuple]:
    rng = random.Random(3)
    lines = [make_random_text(6, seed) for seed in range(400)]
    lines += [
        FOOTER,
        f" {FOOTER.upper()}\t\r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        "short",
    ] * 20
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 8))) for _ in range(250)]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    return [
        *rows,
        rows[20],
        rows[20],
        (21, f"{make_random_text(9, 999)}\n{FOOTER}"),
        (None, FOOTER),
    ]


def test_sample_documents_match_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_matches_sql(
        deduplicated_lines(spark, data_dir), load_sql("deduplicated_lines"), data_dir
    )


@pytest.mark.parametrize(
    "rules",
    [
        LineDedupRules(),
        LINE_DEDUP_RULES,
        replace(LINE_DEDUP_RULES, max_broadcast_bytes=0),
    ],
)
def test_edge_case_rows_match_reference_with_and_without_filter_broadcast(spark, rules):
    with settings(spark, NO_BROADCAST | SMALL_ARROW_BATCHES):
        result = drop_repeated_lines(
            make_df(spark, make_mixed_rows()), rules, with_counts=True
        ).collect()
    assert_same_rows(result, reference_line_dedup(make_mixed_rows(), rules))


def test_hash_collisions_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "hash_strings", lambda keys: np.zeros(len(keys), np.uint64)
    )
    result = drop_repeated_lines(
        make_df(spark, make_mixed_rows()), LINE_DEDUP_RULES, with_counts=True
    )
    assert_same_rows(
        result.collect(), reference_line_dedup(make_mixed_rows(), LINE_DEDUP_RULES)
    )


def test_removes_all_duplicate_lines_from_long_text_and_preserves_other_columns(spark):
    long_text = "\n".join(f"{i}\n{FOOTER}" for i in range(100_000))
    docs = with_conflicting_columns(
        make_df(spark, [(1, FOOTER), (2, long_text), (3, FOOTER)]), "n_lines"
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    expected_texts = [FOOTER, "\n".join(map(str, range(100_000))), ""]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_lines") == [
        (n, text, "extra") for n, text in enumerate(expected_texts, 1)
    ]


def test_updates_n_chars_only_for_modified_texts(spark):
    docs = make_df(
        spark,
        [(1, FOOTER, None), (2, f"é\n{FOOTER}", 32)],
        "doc_id long, text string, n_chars long",
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes and collect_sorted_rows(deduped_df) == [
        (1, FOOTER, None),
        (2, "é", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_df(spark, []), with_counts=True).collect() == []


def test_bloom_filter_finds_all_duplicates_across_partitions_with_few_false_positives(
    spark,
):
    unique_df = spark.range(0, 60_000, numPartitions=5).selectExpr(
        "xxhash64(id) AS hash"
    )
    duplicates_df = spark.range(-2000, 0, numPartitions=3).selectExpr(
        "xxhash64(id) AS hash"
    )
    duplicate_filter = bloom.build_duplicate_filter(
        duplicates_df.union(unique_df).union(duplicates_df)
    )
    bits = duplicate_filter.as_bit_array(1 << 20)
    assert bloom.might_contain(bits, duplicates_df.toArrow()["hash"].to_numpy()).all()
    assert (
        bloom.might_contain(bits, unique_df.toArrow()["hash"].to_numpy()).mean() < 0.03
    )
    assert duplicate_filter.suspects_among(duplicates_df).count() == 2000
    assert duplicate_filter.suspects_among(unique_df).count() < 600
    assert duplicate_filter.as_bit_array(bits.nbytes - 1) is None


def test_rejects_min_docs_below_two():
    with pytest.raises(ValueError):
        LineDedupRules(min_docs=1)
