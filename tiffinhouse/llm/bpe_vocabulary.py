"""Loading and pre-tokenization for byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import sys
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
from tokenizers import Regex, normalizers

from tiffinhouse.llm.arrays import find_sorted

OTHER, LETTER, NUMBER, SPACE = range(4)
NO_MERGE = np.iinfo(np.int32).max

# Contraction suffixes, which form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Vocabulary(NamedTuple):
    """A tokenizer stored as flat arrays.

    ``pairs`` holds the sorted ``left << 32 | right`` key of every merge, with its rank in ``pair_ranks``. ``merged`` maps
    ranks to merged token ids, ``spellings`` token ids to bytes, and ``char_classes`` code points to character classes.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    spellings: list[bytes]
    added_tokens: dict[str, int]
    char_classes: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or ``NO_MERGE`` (the last entry of ``pair_ranks``) if it has none."""
        return self.pair_ranks[
            find_sorted(self.pairs, left.astype(np.int64) << 32 | right)
        ]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file on the driver, rejecting unsupported options that would change the token ids."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(config)
    token_to_id = config["model"]["vocab"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    ranks = {
        token_to_id[left] << 32 | token_to_id[right]: rank
        for rank, (left, right) in enumerate(merges)
    }
    pairs = sorted(ranks)

    alphabet = _build_byte_alphabet()
    char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        token_to_id[token]: token.translate(char_to_byte).encode("latin-1")
        for token in token_to_id.keys() - added_tokens
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in added_tokens.items()
    }
    return Vocabulary(
        byte_ids=np.array([token_to_id[char] for char in alphabet], np.int32),
        pairs=np.array(pairs, np.int64),
        pair_ranks=np.array([*map(ranks.get, pairs), NO_MERGE], np.int32),
        merged=np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        ),
        spellings=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        added_tokens=added_tokens,
        char_classes=_build_char_classes(),
    )


def find_word_starts(
    code_points: np.ndarray, segment_starts: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of word start positions, plus the end position. No rule crosses a segment boundary.

    A word is a contraction; a run of letters, numbers or other symbols, with an optional leading space; or a run of
    whitespace, whose last character is split off if another word follows.
    """
    classes = char_classes[code_points]
    is_segment_boundary = np.zeros(len(code_points) + 1, dtype=bool)
    is_segment_boundary[segment_starts] = is_segment_boundary[-1] = True
    is_word_start = is_segment_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    whitespace_ends = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_segment_boundary[1:-1]
    )
    is_word_start[whitespace_ends] = True
    is_word_start[whitespace_ends[code_points[whitespace_ends] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported_features = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": config.get("normalizer"),
        "a pre-tokenizer other than ByteLevel": pre_tokenizer.get("type")
        != "ByteLevel",
        "ByteLevel options": pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token.get(option) for token in config["added_tokens"])
            for option in token_options
        },
    }
    if violations := [
        name for name, present in unsupported_features.items() if present
    ]:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer; it uses {', '.join(violations)}"
        )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, otherwise the next unused one from U+0100."""
    placeholders = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]


@cache
def _build_char_classes() -> np.ndarray:
    """Classify every code point using ``tokenizers``, since character classes depend on its Unicode version."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes
