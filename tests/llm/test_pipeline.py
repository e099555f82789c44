"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib

import corpus_pipeline
from tests.helpers import collect_sorted_rows, get_sample_dir
from tests.llm import test_line_dedup, test_repetition, test_simhash
from tests.llm.corpus import (
    NEEDS_TOKENIZER,
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tiffinhouse.llm import mixing
from tiffinhouse.llm.queries import LINE_DEDUP_RULES, plan_source_mix
from tiffinhouse.llm.repetition import RepetitionRules
from tiffinhouse.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

pytestmark = NEEDS_TOKENIZER


def test_decoded_output_matches_reference_pipeline(spark):
    rows = read_sample_rows("documents", "doc_id", "text", "source")
    sources = {doc_id: source for doc_id, _, source in rows}
    kept_index = list(RepetitionRules().fields()).index("kept")
    filtered_rows = [
        (doc_id, text)
        for doc_id, text, _ in rows
        if test_repetition.reference_repetition_metrics(text)[kept_index]
    ]
    texts = {
        doc_id: text
        for doc_id, text, *_ in test_line_dedup.reference_line_dedup(
            filtered_rows, LINE_DEDUP_RULES
        )
    }
    fingerprints = {
        doc_id: test_simhash.reference_fingerprint(text)
        for doc_id, text in texts.items()
    }
    deduplicated_ids = set(
        test_simhash.reference_fingerprint_groups(fingerprints).values()
    )
    assert len(rows) > len(filtered_rows) > len(deduplicated_ids) and texts != dict(
        filtered_rows
    )

    docs_df = make_df(
        spark,
        [(doc_id, texts[doc_id], sources[doc_id]) for doc_id in deduplicated_ids],
        DOCUMENT_SCHEMA,
    )
    mixed_rows = collect_sorted_rows(
        mixing.mix_sources(docs_df, plan_source_mix(docs_df, mixing.word_count())),
        "doc_id",
        "text",
    )
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in mixed_rows
    ]
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, get_sample_dir("sf0.01")),
            "doc_id",
            "decoded_sha256",
        )
        == expected
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, make_random_text(200_000, 1), make_random_text(40, 2)]
        )
    ]
    rows += [rows[-1], (None, make_random_text(40, 3), None)]
    docs_df = materialize(
        with_conflicting_columns(
            make_df(spark, rows, DOCUMENT_SCHEMA),
            "kept",
            "n_lines",
            "fingerprint",
            "rate",
            "decoded",
        )
    )
    result_dfs = [stage(spark, docs_df, "") for _, stage in corpus_pipeline.STAGES]
    assert [len(result_df.collect()) for result_df in result_dfs] == [4, 14, 10, 14, 14]
    assert all(result_df.dtypes == docs_df.dtypes for result_df in result_dfs[:-1])


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
