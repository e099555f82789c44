"""Tests for the repetition quality rules, checked against brute-force n-gram counts."""

import random
from collections import Counter

from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    get_sample_dir,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tiffinhouse.llm.queries import repetition_report
from tiffinhouse.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)


def reference_repetition_metrics(text: str | None) -> tuple:
    rules = RepetitionRules()
    words = split_on_whitespace(text)
    n_chars = sum(map(len, words))

    def get_ngrams(n: int) -> list[tuple]:
        return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]

    ngram_counts = Counter(get_ngrams(8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(get_ngrams(8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_on_whitespace(line)
    )
    coverages = [
        sum(
            len("".join(split_on_whitespace(line))) * (count - 1)
            for line, count in line_counts.items()
        )
        / max(n_chars, 1)
    ]
    for n, _ in rules.max_ngram_coverage:
        first_starts = {}
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(n))
            if first_starts.setdefault(ngram, start) != start
        ]
        duplicate_positions = {
            start + offset for start in duplicate_starts for offset in range(n)
        }
        coverages.append(
            sum(len(words[position]) for position in duplicate_positions)
            / max(n_chars, 1)
        )
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    thresholds = [rules.max_line_coverage, *dict(rules.max_ngram_coverage).values()]
    kept = not base_failed and all(
        coverage <= threshold for coverage, threshold in zip(coverages, thresholds)
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        n_chars,
        n_symbols,
        line_counts.total() - len(line_counts),
        len(repeated_positions),
        base_failed,
        kept,
        *coverages,
    )


def test_sample_documents_match_reference_metrics(spark):
    expected = [
        (doc_id, *reference_repetition_metrics(text))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    assert_same_rows(
        repetition_report(spark, get_sample_dir("sf0.01")).collect(), expected
    )


def test_edge_case_repetitive_and_long_texts_match_reference_metrics(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "bb ", "a\n", "\n"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *repetitive_texts, make_random_text(200_000, 1)]),
        (None, "no id"),
        (4, "one"),
    ]
    assert_same_rows(
        measure_repetition(make_df(spark, rows)).collect(),
        [(*row, *reference_repetition_metrics(row[1])) for row in rows],
    )


def test_thresholds_are_inclusive_and_cross_document_duplicates_are_ignored(spark):
    passage = make_random_text(15, 1)
    rows = [
        (1, make_random_text(19, 2)),
        (2, make_random_text(20, 2)),
        (3, make_random_text(20, 2)),
    ]
    rows += [
        (4, f"{passage} {make_random_text(70, 3)} {passage}"),
        (5, f"{passage} {make_random_text(69, 3)} {passage}"),
    ]
    assert collect_sorted_rows(drop_repetitive(make_df(spark, rows)), "doc_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_coverage_rejects_short_repeats_missed_by_base_rules(spark):
    repeated_phrases = " ".join(f"buy cheap pills online now {i}" for i in range(30))
    repeated_lines = "\n".join(f"subscribe-today\nitem{i}" for i in range(30))
    metrics_df = measure_repetition(
        make_df(spark, [(1, repeated_phrases), (2, repeated_lines)])
    )
    assert (
        collect_sorted_rows(metrics_df, "base_failed", "kept") == [(False, False)] * 2
    )


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, [(1, make_random_text(30, 1)), (2, None)]), "kept", "N_WORDS"
    )
    metrics_df = measure_repetition(docs_df)
    assert collect_sorted_rows(metrics_df, "n_words", "kept", "_fields0") == [
        (0, False, "extra"),
        (30, True, "extra"),
    ]
    assert drop_repetitive(docs_df).collect() == docs_df.filter("doc_id = 1").collect()


def test_invalid_utf8_bytes_are_decoded_as_replacement_characters(spark):
    docs_df = spark.range(1).selectExpr("CAST(X'61FF2062' AS STRING) AS text")
    assert collect_sorted_rows(
        measure_repetition(docs_df), "n_words", "word_chars"
    ) == [(2, 3)]


def test_empty_input_returns_no_rows(spark):
    assert measure_repetition(make_df(spark, [])).collect() == []


def test_plan_evaluates_udf_once_without_shuffle(spark):
    plan = get_executed_plan(
        repetition_report(spark, get_sample_dir("sf0.001")).filter("kept")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
