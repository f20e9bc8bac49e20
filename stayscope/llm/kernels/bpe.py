"""Vectorized byte-pair encoding (BPE) and decoding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from stayscope.llm.kernels.arrays import (
    binary_array,
    flat_bytes,
    list_sizes,
    sizes_to_offsets,
    slice_by_budget,
    ranges,
)

BYTES_PER_STEP = 2 << 20
_CHUNK_CACHE_SIZE = 1_000_000
# Each distinct merge in a word costs one round, so words longer than this many bytes are merged in windows.
LONG_WORD = 2048
WINDOW_STRIDE = 128
_NO_MERGE = np.iinfo(np.int32).max
# This byte never occurs in valid UTF-8, so it distinguishes special tokens from words.
_SPECIAL_TOKEN_MARKER = b"\xff"
# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Lead byte of U+0300. Lower code points never compose, and their case mappings and letter classes are the same in
# every Unicode version.
_MIN_NON_LATIN_LEAD_BYTE = 0xCC


@dataclass(frozen=True)
class Vocabulary:
    """Array representation of a tokenizer file.

    `pair_keys` is sorted, `pair_ranks` is aligned with it, and `merged_ids` is indexed by merge rank.
    """

    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    token_bytes: np.ndarray
    token_offsets: np.ndarray
    special_ids: dict[str, int]
    word_pattern: str
    lower_case: bool
    splitter: str
    decodes: bool


def byte_alphabet() -> list[str]:
    """Return the byte-level BPE alphabet. Visible bytes map to themselves, the rest to code points from U+0100."""
    placeholders = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(placeholders))
        for byte in range(256)
    ]


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def merge_words(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to non-empty words and return the flattened token ids and the token count per word."""
    data, offsets = flat_bytes(words)
    symbols = vocabulary.byte_ids[data]
    ends = offsets[1:] - 1
    symbols[ends] = vocabulary.last_byte_ids[data[ends]]
    sizes = np.diff(offsets)
    is_short = sizes <= LONG_WORD
    ids, counts = _merge_rounds(
        symbols[np.repeat(is_short, sizes)], sizes * is_short, vocabulary
    )
    if not len(long_idx := np.flatnonzero(~is_short)):
        return ids, counts
    insert_positions = sizes_to_offsets(counts)[long_idx]
    merged = [
        _merge_long_word(symbols[offsets[i] : offsets[i + 1]], vocabulary)
        for i in long_idx
    ]
    counts[long_idx] = list(map(len, merged))
    return (
        np.insert(
            ids, np.repeat(insert_positions, counts[long_idx]), np.concatenate(merged)
        ),
        counts,
    )


def _merge_long_word(symbols: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Encode a long word in overlapping windows, splicing them where both have the same token at the same offset.

    The result is exact: a token sequence is a word's encoding if every adjacent pair is the encoding of its own bytes,
    and here every adjacent pair comes from a single window. If adjacent windows share no token (e.g. when misaligned
    on a long repeating pattern), retry with larger windows, up to the whole word in the worst case.
    """
    stride = WINDOW_STRIDE
    while (ids := _merge_windows(symbols, stride, vocabulary)) is None:
        stride *= 8
    return ids


def _merge_windows(
    symbols: np.ndarray, stride: int, vocabulary: Vocabulary
) -> np.ndarray | None:
    """Encode a word in windows starting every `stride` bytes. Return None if two adjacent windows share no token."""
    overlap = stride // 4
    starts = np.arange(0, max(len(symbols) - overlap, 1), stride)
    sizes = np.minimum(stride + overlap, len(symbols) - starts)
    merged_batches = (
        _merge_rounds(
            symbols[ranges(starts[batch], sizes[batch])], sizes[batch], vocabulary
        )
        for batch in slice_by_budget(sizes, BYTES_PER_STEP)
    )
    ids, counts = map(np.concatenate, zip(*merged_batches))
    window_idx = np.repeat(np.arange(len(starts)), counts)
    byte_offsets = sizes_to_offsets(np.diff(vocabulary.token_offsets)[ids])
    positions = (
        byte_offsets[:-1]
        + (starts - byte_offsets[sizes_to_offsets(counts)[:-1]])[window_idx]
    )

    token_keys = pair_key(positions, ids)
    is_odd = window_idx % 2 == 1
    shared_positions = (
        np.intersect1d(token_keys[is_odd], token_keys[~is_odd], assume_unique=True)
        >> 32
    )
    splice_points = shared_positions[
        np.unique(shared_positions // stride, return_index=True)[1]
    ]
    if len(splice_points) < len(starts) - 1:
        return None
    bounds = np.concatenate(([0], splice_points, [len(symbols)]))
    return ids[(bounds[window_idx] <= positions) & (positions < bounds[window_idx + 1])]


def _merge_rounds(
    symbols: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to flattened words of the given sizes. Overwrites `symbols`.

    Each round merges all occurrences of each word's lowest-ranked pair. Words with no mergeable pair left are
    excluded from later rounds.
    """
    word_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    ranks = np.empty(len(symbols), np.int32)
    is_stale = np.ones(len(symbols), bool)
    done_words = [word_idx[:0]]
    done_symbols = [symbols[:0]]
    while len(symbols):
        is_last = np.append(word_idx[1:] != word_idx[:-1], True)
        ranks[is_last] = _NO_MERGE
        pair_idx = np.flatnonzero(is_stale & ~is_last)
        keys = pair_key(symbols[pair_idx], symbols[pair_idx + 1])
        key_idx = np.searchsorted(vocabulary.pair_keys, keys)
        ranks[pair_idx] = np.where(
            vocabulary.pair_keys[key_idx] == keys,
            vocabulary.pair_ranks[key_idx],
            _NO_MERGE,
        )

        bounds = np.append(0, np.flatnonzero(is_last) + 1)
        min_ranks = np.repeat(np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds))
        is_active = min_ranks != _NO_MERGE
        done_words.append(word_idx[~is_active])
        done_symbols.append(symbols[~is_active])

        pair_idx = np.flatnonzero((ranks == min_ranks) & is_active)
        # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
        run_start = np.maximum.accumulate(
            np.where(np.diff(pair_idx, prepend=-2) == 1, 0, pair_idx)
        )
        pair_idx = pair_idx[(pair_idx - run_start) % 2 == 0]
        symbols[pair_idx] = vocabulary.merged_ids[ranks[pair_idx]]
        is_stale = np.zeros(len(symbols), bool)
        is_stale[pair_idx] = is_stale[pair_idx - 1] = True
        is_active[pair_idx + 1] = False
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        word_idx = word_idx[active]
        ranks = ranks[active]
        is_stale = is_stale[active]
    word_idx = np.concatenate(done_words)
    return np.concatenate(done_symbols)[
        np.argsort(word_idx, kind="stable")
    ], np.bincount(word_idx, minlength=len(sizes))


class Encoder:
    """Batch text encoder. Splits texts into chunks at spaces and runs BPE only on chunks that are not cached."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._find_words = regex.compile(vocabulary.word_pattern).findall
        self._splitter = Tokenizer.from_str(vocabulary.splitter)
        self._byte_of = {char: byte for byte, char in enumerate(byte_alphabet())}
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._split_specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        ).split
        special_lead_bytes = [token.encode()[0] for token in special_tokens]
        self._needs_care = np.arange(256) >= _MIN_NON_LATIN_LEAD_BYTE
        self._needs_care[special_lead_bytes] = True
        # A space always starts a word when it is followed by neither whitespace nor a special token.
        self._starts_chunk = np.arange(256) > 32
        self._starts_chunk[[*_WHITESPACE_LEAD_BYTES, *special_lead_bytes]] = False
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._known_ids, self._known_offsets = np.empty(0, np.int32), np.zeros(
            1, np.int64
        )

    def _careful_words(self, chunk: str) -> list[bytes]:
        """Split any chunk into words and special tokens using the `tokenizers` library's own Unicode tables."""
        words = []
        for i, segment in enumerate(self._split_specials(chunk)):
            if i % 2:
                words.append(_SPECIAL_TOKEN_MARKER + segment.encode())
                continue
            if self._splitter.normalizer is not None:
                segment = self._splitter.normalizer.normalize_str(segment)
            for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(segment):
                words.append(bytes(map(self._byte_of.__getitem__, word)))
        return words

    def _learn(self, chunks: pa.Array) -> None:
        data, offsets = flat_bytes(chunks)
        needs_fallback = np.logical_or.reduceat(self._needs_care[data], offsets[:-1])
        texts = chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        plain = np.where(needs_fallback, "", texts)
        words = list(
            map(
                self._find_words,
                map(str.lower, plain) if self._vocabulary.lower_case else plain,
            )
        )
        for idx in np.flatnonzero(needs_fallback):
            words[idx] = self._careful_words(texts[idx])
        words = pa.array(words, pa.list_(pa.large_binary()))
        encoded = words.values.dictionary_encode()
        ids, sizes = merge_words(encoded.dictionary, self._vocabulary)
        starts = sizes_to_offsets(sizes)[:-1]
        for token, token_id in self._vocabulary.special_ids.items():
            if (
                idx := encoded.dictionary.index(
                    _SPECIAL_TOKEN_MARKER + token.encode()
                ).as_py()
            ) >= 0:
                ids[starts[idx]], sizes[idx] = token_id, 1
        word_idx = encoded.indices.to_numpy()
        ends = (
            self._known_offsets[-1]
            + sizes_to_offsets(sizes[word_idx])[words.offsets.to_numpy()[1:]]
        )
        self._known = pa.concat_arrays([self._known, chunks])
        self._known_ids = np.concatenate(
            (self._known_ids, ids[ranges(starts[word_idx], sizes[word_idx])])
        )
        self._known_offsets = np.concatenate((self._known_offsets, ends))

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            len(self._known) > _CHUNK_CACHE_SIZE
            or self._known.nbytes > 16 * BYTES_PER_STEP
        ):
            self._forget()
        encoded = chunks.dictionary_encode()
        # Build the hash table on the smaller side (this batch's distinct chunks) and probe it with the cached chunks.
        matches = (
            pc.index_in(self._known, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(cache_misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[cache_misses] = len(self._known) + np.arange(len(cache_misses))
            self._learn(encoded.dictionary.take(cache_misses))
        starts = self._known_offsets[cache_idx]
        chunk_idx = encoded.indices.to_numpy()
        sizes = (self._known_offsets[cache_idx + 1] - starts)[chunk_idx]
        return self._known_ids[ranges(starts[chunk_idx], sizes)], sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids and each text's offsets into them."""
        data, offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(data)][:-1] = (data[:-1] == 32) & self._starts_chunk[data[1:]]
        # Ignore the lookahead at a text's last byte, since the next byte belongs to another text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        ids = [np.empty(0, np.int32)]
        sizes = np.zeros(len(chunk_offsets) - 1, np.int64)
        chunks = binary_array(data, chunk_offsets)
        for batch in slice_by_budget(np.diff(chunk_offsets), BYTES_PER_STEP):
            batch_ids, sizes[batch] = self._encode_chunks(chunks[batch])
            ids.append(batch_ids)
            # Arrow would otherwise retain the hash tables' memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()
        return (
            np.concatenate(ids),
            sizes_to_offsets(sizes)[np.searchsorted(chunk_offsets, offsets)],
        )


def decode_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = vocabulary.token_offsets
    is_known = (ids >= 0) & (ids < len(offsets) - 1)
    ids = np.where(is_known, ids, 0)
    sizes = np.diff(offsets)[ids] * is_known
    buffers = [
        vocabulary.token_bytes[ranges(offsets[ids[batch]], sizes[batch])]
        for batch in slice_by_budget(sizes, BYTES_PER_STEP)
    ]
    data = np.concatenate([vocabulary.token_bytes[:0], *buffers])
    texts = binary_array(
        data, sizes_to_offsets(sizes)[sizes_to_offsets(list_sizes(id_lists))]
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
