"""Licence detection by canonical digest, using only built-in Spark functions.

Each text is canonicalized, loosely following the SPDX matching guidelines, and its SHA-256 is joined against the digests
of known licence texts. Every paragraph, line and sentence is also looked up on its own, as is the header comment of a
source file, to detect notices and headers embedded in documents. Matching is exact: a text with one extra word, such as
"not", does not match.
"""

import json
from importlib.resources import files as package_files
from itertools import chain, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_union,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    explode,
    from_json,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from tiffinhouse.functions.columns import with_pushdown_barrier
from tiffinhouse.llm.columns import quoted_col, sanitized_text
from tiffinhouse.llm.licence_digests import LONG_LICENCE_DIGESTS
from tiffinhouse.operators.joins import salted_join
from tiffinhouse.sources.scratch import materialize

# Maps spelling variants that are equivalent in a licence to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "licences": "licenses",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "version": "v",
    "whilst": "while",
    "wilful": "willful",
}

# Maps SPDX identifiers to the names used for those licences in notices.
LICENCE_NAMES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0-only": (
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ),
    "GPL-3.0-only": (
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ),
    "GPL-3.0-or-later": ("GNU General Public License, version 3 or later",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}

# A notice consists of one phrase from each tuple, followed by a licence name or identifier.
NOTICE_PARTS = (
    (
        "",
        "This code is",
        "This file is",
        "This project is",
        "This software is",
        "This work is",
    ),
    ("distributed under", "licensed under", "released under"),
    ("", "a", "the", "the terms of the"),
)

# Matches the opening words of the bundled licences and notices.
_GRANT_PREFIX = (
    r"\b(?:(?:distributed|licen[cs]ed|released) under|permission (?:is|to)|redistribution and|spdx"
    r"|this (?:code|file|program|project|software|source|work))\b"
)
# Matches a copyright line up to a licence grant that follows it after punctuation. If there is no grant, matches the
# whole line, plus an optional "all rights reserved" on the next line.
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[<\[{]?(?:\d{4}|year|yyyy))|©|\(c\)[ \t]*+\d{4})"
    rf"(?:[^\n]*?[.,;|>)–—-] ++(?={_GRANT_PREFIX})"
    r"|[^\n]*+(?:\n[^\p{L}\p{N}]*+all rights reserved)?)"
)
# Matches the number or letter of a list item, since other copies of the same licence may use bullets instead.
_LIST_MARKER = r"(?:\d{1,2}|[a-z])[.)][ \t]"
_IGNORED_LINE_PREFIX = (
    rf"(?md)^[^\p{{L}}\p{{N}}\n]*?(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
)
# Matches the block comment or consecutive line comments at the start of a source file, after an optional shebang.
_HEADER_COMMENT = (
    r"(?s)\A(?:#![^\n]*+)?\s*+(/\*.*?\*/|<!--.*?-->|(#|//|--).*?(?=\n(?![ \t]*+\2)|\z))"
)


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` for the bundled short licences, standard headers and common one-line notices."""
    entries = [("LicenseRef-All-Rights-Reserved", "All rights reserved.")]
    for path in package_files(__package__).joinpath("licence_texts").iterdir():
        licence, text = path.name.removesuffix(".txt"), path.read_text(encoding="utf-8")
        names = LICENCE_NAMES.get(licence, ())
        titles = [
            "",
            *chain.from_iterable(
                (name, f"The {name}", f"The {name} ({licence})") for name in names
            ),
        ]
        entries += [(licence, f"{title}\n{text}") for title in titles]
    entries += [
        (licence, f"SPDX-License-Identifier: {licence}") for licence in LICENCE_NAMES
    ]
    aliases = [
        (licence, name)
        for licence, names in LICENCE_NAMES.items()
        for name in (licence, *names)
    ]
    prefixes = lit([" ".join(parts) for parts in product(*NOTICE_PARTS)])
    notices = transform(prefixes, lambda prefix: concat_ws(" ", prefix, "text"))
    return _build_licence_table(spark, entries).union(
        _build_licence_table(spark, aliases).select("licence", explode(notices))
    )


def hash_licences(licences_df: DataFrame) -> DataFrame:
    """Convert rows of ``licence`` and ``text`` to ``licence`` and ``digest``, dropping those with an empty canonical form."""
    canonical_df = licences_df.select(
        "licence",
        with_pushdown_barrier(
            _remove_line_breaks(canonicalize_text(sanitized_text("text")))
        ).alias("form"),
    )
    return canonical_df.filter(col("form") != "").select(
        "licence", sha2("form", 256).alias("digest")
    )


def load_bundled_digests(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``digest`` for ``load_known_licences`` and for the long licences, such as the full GPL."""
    entries = [
        (licence, digest)
        for licence, digests in LONG_LICENCE_DIGESTS.items()
        for digest in digests
    ]
    return hash_licences(load_known_licences(spark)).union(
        _build_licence_table(spark, entries, "digest")
    )


def canonicalize_text(text: Column) -> Column:
    """Lowercase the text, normalize spelling, and strip copyright lines, list markers, punctuation and spaces.

    Only letters and digits are retained, so "sub-license", "sub license" and "sublicence" are equivalent. Line ends
    are marked with a line feed, and sentence ends with a carriage return.
    """
    spelling_map = create_map(
        *map(lit, chain.from_iterable(EQUIVALENT_SPELLINGS.items()))
    )
    body = regexp_replace(
        lower(_replace_all(text, {"\r": "\n"})), _IGNORED_LINE_PREFIX, ""
    )
    words = split(
        _replace_all(body, {" & ": " and ", ". ": " \r ", "\n": " \n "}),
        r"[^\p{L}\p{N}\r\n]+",
    )
    normalized_words = transform(
        words,
        lambda word: when(
            word.isin(*EQUIVALENT_SPELLINGS), spelling_map[word]
        ).otherwise(word),
    )
    return array_join(normalized_words, "")


def scan_licences(
    docs: DataFrame,
    licences_df: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match each text and its segments against ``licences_df`` (``licence``, ``text``), or else ``load_bundled_digests``.

    The segments are the header comment and each paragraph, line and sentence.

    Returns the id, ``canonical_sha256``, ``licence`` (the full-text match, or null) and ``licences`` (the sorted matches
    of the full text and all segments). Known texts that share a digest resolve to the smallest licence name. Null or
    empty text gets the digest of the empty string and matches nothing. Rows with the same id, including null, and the
    same canonical text are deduplicated, and empty input yields empty output. Texts of any length are scanned in full
    and are not shuffled. No other column is read.
    """
    known_df = (
        load_bundled_digests(docs.sparkSession)
        if licences_df is None
        else hash_licences(licences_df)
    )
    lookup_df = materialize(
        known_df.groupBy("digest").agg(F.min("licence").alias("licence"))
    )
    canonical_df = docs.select(
        quoted_col(id_col).alias("id"),
        with_pushdown_barrier(canonicalize_text(sanitized_text(text_col))).alias(
            "form"
        ),
        canonicalize_text(
            regexp_extract(sanitized_text(text_col), _HEADER_COMMENT, 1)
        ).alias("header"),
    )
    segment_digests = transform(
        _split_segments(col("form"), col("header")), lambda segment: sha2(segment, 256)
    )
    segments_df = canonical_df.withColumn(
        "canonical_sha256", sha2(_remove_line_breaks(col("form")), 256)
    ).select(
        "id",
        "canonical_sha256",
        explode(array_union(array("canonical_sha256"), segment_digests)).alias(
            "digest"
        ),
    )
    is_full_text = col("digest") == col("canonical_sha256")
    return (
        salted_join(segments_df, lookup_df, "digest", "left")
        .filter(is_full_text | col("licence").isNotNull())
        .groupBy(col("id").alias(id_col), "canonical_sha256")
        .agg(
            get(collect_set(when(is_full_text, col("licence"))), 0).alias("licence"),
            sort_array(collect_set("licence")).alias("licences"),
        )
    )


def _split_segments(form: Column, header: Column) -> Column:
    """Return the distinct segments of a canonical form, with line and sentence markers removed."""
    line_delimited = _replace_all(form, {"\r": ""})
    blocks = transform(
        array_append(split(line_delimited, "\n\n"), header), _remove_line_breaks
    )
    return array_distinct(
        concat(blocks, split(line_delimited, "\n"), split(form, "[\r\n]"))
    )


def _build_licence_table(
    spark: SparkSession, entries: list[tuple[str, str]], value_col: str = "text"
) -> DataFrame:
    """Build a DataFrame of ``licence`` and ``value_col`` from a literal, so that no task needs a Python worker."""
    pairs = explode(from_json(lit(json.dumps(entries)), "array<array<string>>")).alias(
        "pair"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(pairs)
        .selectExpr("pair[0] AS licence", f"pair[1] AS {value_col}")
    )


def _remove_line_breaks(form: Column) -> Column:
    return _replace_all(form, {"\r": "", "\n": ""})


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
