"""Tests for licence detection. All copyright holders are fictional."""

import hashlib
import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from tests.helpers import (
    get_executed_plan,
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
)
from tiffinhouse.llm.licence_digests import LONG_LICENCE_DIGESTS
from tiffinhouse.llm.licences import scan_licences
from tiffinhouse.llm.queries import licence_scan

LICENCE_TEXTS = {
    path.name[:-4]: path.read_text()
    for path in files("tiffinhouse.llm").joinpath("licence_texts").iterdir()
}
NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
}

# Full texts of the long licences on Debian-based systems. The files are listed in LONG_LICENCE_DIGESTS order.
SYSTEM_LICENCE_DIR = Path("/usr/share/common-licenses")
LONG_LICENCE_FILES = (
    "Apache-2.0 Artistic CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1 MPL-2.0"
).split()


def scan_texts(spark, texts: list, column: str) -> list:
    return [
        value
        for _, value in collect_sorted_rows(
            scan_licences(make_df(spark, enumerate(texts))), "doc_id", column
        )
    ]


def test_reports_exact_notices_in_sample_documents(spark):
    expected = [
        (
            doc_id,
            sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES}),
        )
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    result = licence_scan(spark, get_sample_dir("sf0.01"))
    assert collect_sorted_rows(result, "doc_id", "licences") == sorted(
        expected
    ) and any(licences for _, licences in expected)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_detects_bundled_licences_in_comments_after_copyright_line(spark):
    def format_as_comment(text: str) -> str:
        lines = [
            "Copyright (c) 2019-2024 Example Ltd",
            "All rights reserved.",
            *text.upper().splitlines(),
        ]
        return "\r\n".join(f" * {line}" for line in lines)

    assert scan_texts(
        spark, [format_as_comment(text) for text in LICENCE_TEXTS.values()], "licence"
    ) == list(LICENCE_TEXTS)


@pytest.mark.skipif(
    not SYSTEM_LICENCE_DIR.is_dir(),
    reason="this system has no folder of published licence texts",
)
def test_detects_long_licences_with_and_without_appendix(spark):
    cases = []
    for licence, filename in zip(LONG_LICENCE_DIGESTS, LONG_LICENCE_FILES, strict=True):
        text = (SYSTEM_LICENCE_DIR / filename).read_text(encoding="utf-8")
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        variant = (
            f"Copyright 2024 Example Ltd\n{text.replace('License', 'Licence').upper()}"
        )
        cases += [
            (licence, text),
            (licence, terms + end_marker),
            (licence, variant),
            (None, f"{text} Except on Sundays."),
        ]
    assert scan_texts(spark, [text for _, text in cases], "licence") == [
        licence for licence, _ in cases
    ]


def test_ignores_titles_spelling_variants_bullets_and_punctuation(spark):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    variants = [
        f"The MIT Licence (MIT)\n\n© Example Ltd\n\n{mit}",
        textwrap.fill(mit, 21)
        .replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and this", " & this"),
        re.sub(r"\d\.", "-", bsd).replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR"),
    ]
    assert scan_texts(spark, variants, "licence") == ["MIT", "MIT", "BSD-3-Clause"]


def test_changed_word_or_added_clause_does_not_match(spark):
    modified_texts = [
        LICENCE_TEXTS["MIT"].replace("without restriction", "with restriction"),
        f"{LICENCE_TEXTS['MIT']}\nThe software shall not be used on Sundays.",
        "Not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
    ]
    assert scan_texts(spark, modified_texts, "licences") == [[]] * 4


def test_lists_notices_in_long_text_without_full_text_match(spark):
    text = f"# SPDX-License-Identifier: MIT\n{make_random_text(200_000, 1)}\n{'-' * 200_000}\nlicenced under cc-by-sa-4.0"
    result = scan_licences(make_df(spark, [(1, text)]))
    assert collect_sorted_rows(result, "licence", "licences") == [
        (None, ["CC-BY-SA-4.0", "MIT"])
    ]


def test_detects_notice_as_single_sentence_or_multi_sentence_line(spark):
    header = " ".join(LICENCE_TEXTS["MPL-2.0"].split())
    texts = [
        "Made by hand. Released under the MIT License. Enjoy!",
        f"First line\n{header}\nLast line",
    ]
    assert scan_texts(spark, texts, "licences") == [["MIT"], ["MPL-2.0"]]


def test_detects_licence_grant_on_copyright_line(spark):
    texts = [
        "Some text\nCopyright 2024 Example Ltd. Released under the MIT License.\nMore text",
        "© Example Ltd | Licensed under CC BY 4.0",
        f"Copyright (c) 2024 Example Ltd. All rights reserved. {' '.join(LICENCE_TEXTS['ISC'].split())}",
        "Copyright 2024 Example Ltd. Not released under the MIT License.",
        f"Copyright 2024 {'Example, ' * 100_000}",
    ]
    assert scan_texts(spark, texts, "licences") == [
        ["MIT"],
        ["CC-BY-4.0"],
        ["ISC"],
        [],
        [],
    ]


def test_matches_multiline_header_comments_and_wrapped_paragraphs(spark):
    def make_licence_header(licence: str, prefix: str) -> str:
        return "\n".join(
            f"{prefix} {line}"
            for line in [
                "Copyright 2024 Example Ltd",
                *LICENCE_TEXTS[licence].splitlines(),
            ]
        )

    texts = [
        f"/*\n{make_licence_header('BSD-3-Clause', ' *')}\n */\nint main() {{}} /* the end */",
        f"#!/bin/sh\n{make_licence_header('MIT', '#')}\n\n# Say hello.\necho hello",
        f"{make_licence_header('Apache-2.0', '//')}\npackage main".replace(
            "\n", "\r\n"
        ),
        "A title\n\nThis work is licensed under the GNU General\nPublic License, version 3.\n\nThe rest",
        f"/* never closed {make_random_text(100_000, 1)}",
        "# a remark\n" * 100_000,
    ]
    expected = [["BSD-3-Clause"], ["MIT"], ["Apache-2.0"], ["GPL-3.0-only"], [], []]
    result = scan_licences(make_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result, "doc_id", "licence", "licences") == [
        (n, None, names) for n, names in enumerate(expected)
    ]


def test_handles_edge_case_rows_and_custom_licences(spark):
    entries = [("B", "Two words"), ("A", "TWO-WORDS"), ("C", None), (None, "one")]
    licences_df = make_df(spark, entries, "licence string, text string")
    docs = with_conflicting_columns(
        make_df(spark, [*enumerate(EDGE_CASE_TEXTS), (5, "two words"), (None, None)]),
        "licence",
        "digest",
    )
    with settings(spark, NO_BROADCAST):
        rows = collect_sorted_rows(scan_licences(docs, licences_df))
    assert [row[0] for row in rows] == [None, *range(len(EDGE_CASE_TEXTS))]
    assert {row[1] for row in rows[:5]} == {hashlib.sha256(b"").hexdigest()}
    assert [row for row in rows if row[3]] == [
        (5, hashlib.sha256(b"twowords").hexdigest(), "A", ["A"])
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(make_df(spark, [])).collect() == []
