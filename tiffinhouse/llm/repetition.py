"""Quality rules by repetition coverage: how much of a text lies inside duplicated n-grams and lines.

The measures follow Rae et al., "Scaling Language Models" (2021), appendix A.1. Nothing is shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tiffinhouse.llm.arrays import (
    HASH_BASE,
    flatten,
    map_texts,
    splitmix64,
    split_words,
)
from tiffinhouse.llm.columns import sanitized_text, with_struct_fields

# Characters that are common in markup and spam but rare in prose.
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class RepetitionRules:
    """When a text is rejected.

    The base rules ask for ``min_words`` words, of which at most ``max_repeat_percent`` lie in a window of
    ``repeat_window`` words that occurs again. ``max_ngram_coverage`` pairs n-gram lengths with the largest share of
    word characters that may lie inside later copies of such n-grams; ``max_line_coverage`` is that share for lines.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_ngram_coverage: tuple[tuple[int, float], ...] = (
        (2, 0.6),
        (3, 0.4),
        (5, 0.25),
        (10, 0.2),
    )
    max_line_coverage: float = 0.2

    def fields(self) -> dict[str, str]:
        """The names and types of the measures."""
        counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        shares = [
            "line_coverage",
            *(f"ngram{length}_coverage" for length, _ in self.max_ngram_coverage),
        ]
        verdicts = ["base_failed", "kept"]
        return (
            dict.fromkeys(counts, "long")
            | dict.fromkeys(verdicts, "boolean")
            | dict.fromkeys(shares, "double")
        )


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Add each text's measures and verdict. Words are runs between ASCII white space, compared exactly.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters of ``SYMBOLS``).
    - ``n_dup_lines``: lines that hold a word and equal an earlier line.
    - ``n_repeat_words``: words inside a repeated window, its first occurrence included.
    - ``base_failed``, and ``kept`` if neither a base rule nor a coverage limit is broken. A share that equals
      its limit passes.
    - ``line_coverage`` and ``ngram<n>_coverage``: the shares that the limits apply to.

    A null or empty text measures zero throughout and fails for having too few words. Every row is judged on its own
    whole text, so repeated rows get equal verdicts and nulls in other columns do not matter. Columns named like a
    measure are replaced, and an empty table stays empty.
    """
    return with_struct_fields(
        docs, _repetition_metrics(text_col, rules), rules.fields()
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """The rows that ``measure_repetition`` marks as kept, with their columns unchanged."""
    return docs.filter(_repetition_metrics(text_col, rules)["kept"])


def _repetition_metrics(text_col: str, rules: RepetitionRules) -> Column:
    schema = ", ".join(f"{name} {kind}" for name, kind in rules.fields().items())
    return map_texts(
        sanitized_text(text_col), partial(_measure_chunk, rules=rules), schema
    )


def _measure_chunk(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    def per_text(owners: np.ndarray, amounts: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owners, amounts, len(texts)).astype(np.int64)

    words, owners = split_words(texts)
    chars = pc.utf8_length(words).to_numpy()
    limits = dict(rules.max_ngram_coverage)
    repeats = _find_repeated_ngrams(words, owners, {rules.repeat_window, *limits})
    line_owners, line_chars = _find_repeated_lines(texts)
    in_repeat = _coverage_mask(
        np.concatenate(repeats[rules.repeat_window]), rules.repeat_window, len(words)
    )

    found = {
        "n_words": per_text(owners),
        "word_chars": per_text(owners, chars),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": per_text(line_owners),
        "n_repeat_words": per_text(owners[in_repeat]),
    }
    too_repetitive = (
        100 * found["n_repeat_words"] > rules.max_repeat_percent * found["n_words"]
    )
    found["base_failed"] = (found["n_words"] < rules.min_words) | too_repetitive

    all_chars = np.maximum(found["word_chars"], 1)
    found["line_coverage"] = per_text(line_owners, line_chars) / all_chars
    found["kept"] = ~found["base_failed"] & (
        found["line_coverage"] <= rules.max_line_coverage
    )
    for length, limit in limits.items():
        _, later = repeats[length]
        copied = _coverage_mask(later, length, len(words))
        found[f"ngram{length}_coverage"] = share = (
            per_text(owners[copied], chars[copied]) / all_chars
        )
        found["kept"] &= share <= limit
    return pa.StructArray.from_arrays(
        [found[name] for name in rules.fields()], list(rules.fields())
    )


def _find_repeated_ngrams(
    words: pa.Array, owners: np.ndarray, lengths: set[int]
) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length, where the n-grams that a text repeats start: their first occurrences, and their later ones.

    A window's hash starts from its text's number and rolls on by one word per length. Only a window that is
    repeated can grow into a longer one that is, so few are left to hash after the shortest length.
    """
    values = splitmix64(words.dictionary_encode().indices.to_numpy())
    ends = np.cumsum(np.bincount(owners))[owners]
    starts = np.arange(len(words))
    hashes = splitmix64(~owners)
    found = {}
    for length in range(1, max(lengths) + 1):
        fits = starts + length <= ends[starts]
        starts = starts[fits]
        hashes = hashes[fits] * HASH_BASE + values[starts + length - 1]
        if length in lengths:
            repeated, later = _find_repeats(hashes)
            found[length] = starts[repeated & ~later], starts[later]
            starts = starts[repeated]
            hashes = hashes[repeated]
    return found


def _find_repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each line that has a word and equals an earlier line of its text: that text, and its word characters."""
    lines, owners = flatten(pc.split_pattern(texts, "\n"))
    _, later = _find_repeats(
        owners << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    words, line_numbers = split_words(lines.filter(later))
    chars = np.bincount(line_numbers, pc.utf8_length(words).to_numpy(), later.sum())
    return owners[later][chars > 0], chars[chars > 0]


def _find_repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which have occurred before."""
    _, firsts, groups, counts = np.unique(
        values, return_index=True, return_inverse=True, return_counts=True
    )
    return counts[groups] > 1, firsts[groups] != np.arange(len(values))


def _coverage_mask(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in at least one of the windows."""
    inside = np.zeros(n_words, dtype=bool)
    for offset in range(length):
        inside[starts + offset] = True
    return inside
