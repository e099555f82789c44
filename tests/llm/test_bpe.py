"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from tests.helpers import get_executed_plan, collect_sorted_rows, get_sample_dir
from tests.llm.corpus import (
    NEEDS_TOKENIZER,
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tiffinhouse.llm import bpe
from tiffinhouse.llm.bpe_vocabulary import load_vocabulary
from tiffinhouse.llm.queries import TOKENIZER_FILE, token_digests

pytestmark = NEEDS_TOKENIZER


def tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(tokenizer_path())


def make_edge_case_texts() -> list[str]:
    """Generate synthetic texts that cover the special cases of the pre-tokenization rules."""
    rng = random.Random(5)
    fragments = [
        *"  ''\n\t\r \u0085\x1cstmdSé漢1²٣!.🍛՘",
        "re",
        "ve",
        "ll",
        "the",
        "<|endoftext|>",
        "<|endoftext|",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)
    ]
    unicode_text = "".join(
        f"{chr(code)}'s"
        for code in rng.sample([*range(0xD800), *range(0xE000, 0x34000)], 9000)
    )
    long_words = [
        *("a" * n for n in range(250, 262)),
        " " * 999,
        "".join(rng.choices("abcde", k=50_000)),
        "漢" * 300,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        unicode_text,
        *long_words,
        make_random_text(200_000, 1),
    ]


def test_sample_document_digests_match_reference(spark, library):
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    digests_df = token_digests(spark, get_sample_dir("sf0.01"))
    assert collect_sorted_rows(digests_df) == sorted(expected)
    assert get_executed_plan(digests_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(digests_df)


def test_edge_case_texts_match_reference_ids_and_round_trip(spark, library, vocabulary):
    texts = make_edge_case_texts()
    result = bpe.decode(
        bpe.encode(make_df(spark, enumerate(texts)), vocabulary), vocabulary
    )
    for (_, ids, decoded), text in zip(
        collect_sorted_rows(result, "doc_id", "ids", "decoded"), texts, strict=True
    ):
        assert (ids, decoded) == (
            library.encode(text or "", add_special_tokens=False).ids,
            text or "",
        ), repr(text)


def test_decoding_arbitrary_ids_matches_reference(spark, library, vocabulary):
    rng = random.Random(6)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(9)]
        for _ in range(500)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "",
        "!",
    ]
    ids_df = make_df(
        spark,
        enumerate([*id_lists, None, [], [None, -4, 0, 10**6]]),
        "doc_id long, ids array<int>",
    )
    assert collect_sorted_rows(
        bpe.decode(ids_df, vocabulary), "doc_id", "decoded"
    ) == list(enumerate(expected))


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, vocabulary):
    docs = with_conflicting_columns(
        make_df(spark, [(None, None), (1, "!"), (1, "!")]), "n_tokens", "decoded"
    )
    result = collect_sorted_rows(
        bpe.encode_and_decode(docs, vocabulary),
        "doc_id",
        "n_tokens",
        "packed_ids",
        "decoded",
        "key",
    )
    assert result == [
        (None, 0, b"", "", "extra"),
        *[(1, 1, bytes(4), "!", "extra")] * 2,
    ]
    assert bpe.encode_and_decode(make_df(spark, []), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="normalizer"):
        load_vocabulary(tokenizer_path("word_bpe_49k.json"))
