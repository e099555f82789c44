"""Byte-level BPE encoding and decoding with contiguous rank arrays.

Each short word is stored as a row of tokens and a row of merge ranks for its adjacent pairs. Each step finds the lowest
rank, merges that pair and recomputes the two neighbouring ranks. Steps are vectorized as a matrix over all distinct
words in a chunk. This is quadratic in word length, so the rare long word uses a heap instead, which applies the same
merges in the same order. No shuffle is required.
"""

import heapq
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce

from tiffinhouse.llm.arrays import map_chunks, concat_ranges, slice_by_budget, text_runs
from tiffinhouse.llm.bpe_vocabulary import NO_MERGE, Vocabulary, find_word_starts
from tiffinhouse.llm.columns import quoted_col, sanitized_text, with_struct_fields

MAX_SHORT_WORD_BYTES = 256
_IDS_PER_CHUNK = 1 << 19


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add a column with the token ids of each text, without truncation, padding or added special tokens.

    A special token that appears literally in a text is encoded as its id. Null or empty text yields no ids. Rows are
    encoded independently, so duplicate rows and nulls in other columns have no effect. Rank ties are broken by merging
    the leftmost pair first. An existing ``ids_col`` column is replaced, and empty input yields empty output.
    """
    return docs.withColumn(
        ids_col,
        _map_with_vocabulary(
            docs, vocabulary, _encode_chunk, sanitized_text(text_col), "array<int>"
        ),
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each list of token ids, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. Rows are
    decoded independently and in full. An existing ``text_col`` column is replaced, and empty input yields empty output.
    """

    def slice_id_lists(id_lists: pa.ListArray):
        return slice_by_budget(
            pc.list_value_length(id_lists).to_numpy(), _IDS_PER_CHUNK
        )

    ids = coalesce(quoted_col(ids_col), array())
    return docs.withColumn(
        text_col,
        _map_with_vocabulary(
            docs, vocabulary, _decode_chunk, ids, "string", slice_id_lists
        ),
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, for writing training data and verifying that it round-trips.

    Adds ``n_tokens``, ``packed_ids`` (little-endian uint32, the layout trainers memory-map) and ``decoded``,
    replacing any existing columns with those names.
    """
    schema = "n_tokens long, packed_ids binary, decoded string"
    results = _map_with_vocabulary(
        docs, vocabulary, _encode_and_decode_chunk, sanitized_text(text_col), schema
    )
    return with_struct_fields(docs, results, ["n_tokens", "packed_ids", "decoded"])


def _map_with_vocabulary(
    docs: DataFrame,
    vocabulary: Vocabulary,
    func: Callable,
    values: Column,
    schema: str,
    chunker: Callable = text_runs,
) -> Column:
    """Apply ``func`` to each chunk, broadcasting the vocabulary, whose size is bounded by the tokenizer file."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    return map_chunks(
        values,
        chunker,
        lambda chunk: func(chunk, Vocabulary(*broadcast_vocab.value)),
        schema,
    )


def _encode_and_decode_chunk(texts: pa.Array, vocabulary: Vocabulary) -> pa.StructArray:
    ids = _encode_chunk(texts, vocabulary)
    offsets = ids.offsets.to_numpy()
    packed_ids = _binary_array(ids.values.to_numpy().astype("<u4"), 4 * offsets)
    fields = [
        np.diff(offsets).astype(np.int64),
        packed_ids,
        _decode_chunk(ids, vocabulary),
    ]
    return pa.StructArray.from_arrays(fields, ["n_tokens", "packed_ids", "decoded"])


def _encode_chunk(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, word_offsets = _pretokenize(texts, vocabulary)
    dict_array = _binary_array(data, word_offsets).dictionary_encode()
    ids_per_word = _encode_words(dict_array.dictionary, vocabulary).take(
        dict_array.indices
    )
    text_offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    first_word_indices = np.searchsorted(word_offsets, text_offsets)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.to_numpy()[first_word_indices], ids_per_word.values
    )


def _decode_chunk(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    offsets = ids.offsets.to_numpy()
    unknown_id = len(vocabulary.spellings)
    tokens = pa.array([*vocabulary.spellings, b""]).take(
        np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    )
    text_bytes = pc.binary_join(
        pa.ListArray.from_arrays(offsets - offsets[0], tokens), b""
    )
    return pa.array(
        [raw.decode(errors="replace") for raw in text_bytes.to_pylist()], pa.string()
    )


def _pretokenize(texts: pa.Array, vocabulary: Vocabulary) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their word boundary offsets. An added token is a single word."""
    longest_first = sorted(vocabulary.added_tokens, key=len, reverse=True)
    added_token_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    segments = [
        segment
        for text in texts.to_pylist()
        for segment in added_token_pattern.split(text)
    ]
    lengths = np.fromiter(map(len, segments), np.int64, len(segments))
    segment_starts = np.cumsum(lengths) - lengths
    joined = "".join(segments)

    is_word_start = find_word_starts(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        segment_starts,
        vocabulary.char_classes,
    )
    is_added = np.array(
        [segment in vocabulary.added_tokens for segment in segments], dtype=bool
    )
    is_word_start[
        concat_ranges(segment_starts[is_added] + 1, lengths[is_added] - 1)
    ] = False
    data = joined.encode()
    char_offsets = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10), len(data)
    )
    return data, char_offsets[is_word_start]


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each word. They overwrite the word's leading byte ids in a single flat array."""
    lengths = pc.binary_length(words).to_numpy()
    starts = np.cumsum(lengths) - lengths
    ids = vocabulary.byte_ids[
        np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
    ]
    token_counts = np.zeros(len(words), np.int64)

    is_short = lengths <= MAX_SHORT_WORD_BYTES
    token_counts[is_short] = _merge_short_words(
        ids, starts[is_short], lengths[is_short], vocabulary
    )
    if not is_short.all():
        ranks = dict(zip(vocabulary.pairs.tolist(), vocabulary.pair_ranks.tolist()))
        for word_index in np.flatnonzero(~is_short):
            tokens = _merge_long_word(
                ids[starts[word_index] :][: lengths[word_index]].tolist(),
                ranks,
                vocabulary.merged,
            )
            ids[starts[word_index] :][: len(tokens)], token_counts[word_index] = (
                tokens,
                len(tokens),
            )
    for token, token_id in vocabulary.added_tokens.items():
        if (word_index := pc.index(words, token.encode()).as_py()) >= 0:
            ids[starts[word_index]], token_counts[word_index] = token_id, 1
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(token_counts)), ids[concat_ranges(starts, token_counts)]
    )


def _merge_short_words(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Apply BPE merges to the words in ``ids`` in place and return the token count of each word.

    Each step shortens every active word by one token, so a word is added to the matrix when the width equals its length.
    """
    token_counts = np.zeros(len(starts), np.int64)
    max_width = int(lengths.max(initial=0))
    active_words = np.empty(0, np.int64)
    tokens = np.empty((0, max_width), np.int32)
    ranks = np.empty((0, max_width), np.int32)
    for width in range(max_width, 0, -1):
        columns = np.arange(width)
        new_words = np.flatnonzero(lengths == width)
        new_tokens = ids[starts[new_words, None] + columns]
        new_ranks = np.full_like(new_tokens, NO_MERGE)
        new_ranks[:, :-1] = vocabulary.ranks(new_tokens[:, :-1], new_tokens[:, 1:])
        active_words = np.append(active_words, new_words)
        tokens = np.vstack([tokens, new_tokens])
        ranks = np.vstack([ranks, new_ranks])

        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(active_words)), merge_pos]
        done = min_ranks == NO_MERGE
        (
            ids[starts[active_words[done], None] + columns],
            token_counts[active_words[done]],
        ) = (tokens[done], width)

        keep_mask = (columns != merge_pos[:, None] + 1) & ~done[:, None]
        active_words = active_words[~done]
        merge_pos = merge_pos[~done]
        tokens = tokens[keep_mask].reshape(len(active_words), width - 1)
        ranks = ranks[keep_mask].reshape(len(active_words), width - 1)
        rows = np.arange(len(active_words))
        tokens[rows, merge_pos], ranks[rows, merge_pos] = (
            vocabulary.merged[min_ranks[~done]],
            NO_MERGE,
        )
        for pair_pos in (merge_pos - 1, merge_pos):
            in_bounds = (pair_pos >= 0) & (pair_pos < width - 2)
            row, left = rows[in_bounds], pair_pos[in_bounds]
            ranks[row, left] = vocabulary.ranks(
                tokens[row, left], tokens[row, left + 1]
            )
    return token_counts


def _merge_long_word(
    tokens: list[int], ranks: dict[int, int], merged_ids: np.ndarray
) -> list[int]:
    """Apply BPE merges with a heap and a linked list. The sentinel -1 marks removed tokens and both ends, and never merges."""
    tokens = [-1, *tokens, -1]
    prev_pos = list(range(-1, len(tokens) - 1))
    next_pos = list(range(1, len(tokens) + 1))

    def rank_at(left: int) -> int | None:
        return ranks.get(tokens[left] << 32 | tokens[next_pos[left]])

    heap = sorted(
        (rank, left)
        for left in range(1, len(tokens) - 1)
        if (rank := rank_at(left)) is not None
    )
    while heap:
        rank, left = heapq.heappop(heap)
        if rank_at(left) != rank:
            continue
        right = next_pos[left]
        tokens[left], tokens[right] = int(merged_ids[rank]), -1
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pair_pos in (prev_pos[left], left):
            if (rank := rank_at(pair_pos)) is not None:
                heapq.heappush(heap, (rank, pair_pos))
    return [token for token in tokens if token >= 0]


def _binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
