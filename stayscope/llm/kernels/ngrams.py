"""Encode blocks of texts as word id sequences and score them with Katz backoff.

Discounted counts are integer multiples of 1 / `FIXED_POINT_SCALE`. Their sums are therefore exact in any order, as is
the probability mass that a context reserves for unseen words.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from xxhash import xxh3_128_digest

from stayscope.llm.kernels.arrays import (
    byte_sizes,
    list_sizes,
    sizes_to_offsets,
    slice_by_budget,
)
from stayscope.llm.kernels.packets import DistinctKeys, Part, to_single_list_array, pack

FIXED_POINT_SCALE = 1 << 14
# Lookups return 0 for out-of-vocabulary words. This id marks the start of a text, and word ids begin after it.
START_TOKEN_ID = 1

# A word's key is an 84-bit hash, split across three 28-bit columns.
WORD_KEY_WIDTH = 3
WORD_BLOCK_SCHEMA = (
    "task long, place long, doc_id array<long>, n_tokens array<long>, n_words long, "
    "key_0 binary, key_1 binary, key_2 binary, tokens binary"
)
_DOC_COLUMN_TYPES = {
    "doc_id": "long",
    "n_tokens": "long",
    "n_known": "long",
    "log_counts": "double",
    "score": "double",
}
DOC_COLUMNS = list(_DOC_COLUMN_TYPES)
ID_BLOCK_SCHEMA = "part int, ids binary, is_open binary, n_open binary, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _DOC_COLUMN_TYPES.items()
)

_BLOCK_BYTES = 6 << 20


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        blocks = [
            rows[row_slice]
            for row_slice in slice_by_budget(
                byte_sizes(rows["text"]) + 16, _BLOCK_BYTES
            )
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _hash_words(words: pa.Array) -> dict[str, pa.Array]:
    joined_words = (
        pc.binary_join(to_single_list_array(words), " ").cast(pa.binary())[0].as_py()
    )
    hash_parts = np.frombuffer(
        b"".join(map(xxh3_128_digest, joined_words.split(b" "))), "<i4"
    )
    return {
        f"key_{i}": pack(hash_parts[i::4] & (1 << 28) - 1)
        for i in range(WORD_KEY_WIDTH)
    }


def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize `(doc_id, text)` rows into dictionary-encoded blocks.

    Each block holds the keys of its distinct words, most frequent first, and `tokens` as indices into that list.
    An empty word terminates every text.
    """
    for block_idx, block in enumerate(_iter_blocks(batches)):
        trimmed = pc.ascii_trim_whitespace(
            pc.ascii_lower(block["text"].cast(pa.string()))
        )
        texts = pc.ascii_split_whitespace(
            pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, "", " "))
        )
        encoded = texts.flatten().dictionary_encode()
        tokens = encoded.indices.to_numpy()
        frequency_order = np.argsort(-np.bincount(tokens), kind="stable")
        yield pa.record_batch(
            {
                "task": [TaskContext.get().partitionId()],
                "place": [block_idx],
                "doc_id": to_single_list_array(block["doc_id"]),
                "n_tokens": to_single_list_array(list_sizes(texts).astype(np.int64)),
                "n_words": [len(frequency_order)],
                **_hash_words(encoded.dictionary.take(frequency_order)),
                "tokens": pack(np.argsort(frequency_order).astype(np.int32)[tokens]),
            }
        )
        pa.default_memory_pool().release_unused()


def word_keys(block: Part) -> list[np.ndarray]:
    return block.keys(WORD_KEY_WIDTH)


def assign_word_ids(shard: int, counts: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign word ids that are unique across shards. Frequent words get smaller ids, which pack into fewer bytes."""
    return (
        START_TOKEN_ID
        + 1
        + shard
        + n_shards * np.argsort(np.argsort(-counts, kind="stable"))
    )


def with_ids(block: Part, order: int, n_shards: int) -> dict:
    """Convert a word block, already joined with each word's `id` and `count`, to a sequence of `ids`.

    Each text is left-padded with `order - 1` start tokens. `is_open` flags the tokens not yet scored, and
    `log_counts` is the sum of log10(count + 1) over a text's tokens.
    """
    key_idx = DistinctKeys(word_keys(block), n_shards).of_rows()
    tokens = block["tokens"]
    n_tokens = block.column("n_tokens").flatten().to_numpy()
    counts = block["count"][key_idx]
    starts = sizes_to_offsets(n_tokens)[:-1]
    pad_positions = np.repeat(starts, order - 1)
    return {
        "part": np.int32([block.number]),
        "ids": pack(
            np.insert(block["id"][key_idx][tokens], pad_positions, START_TOKEN_ID)
        ),
        "is_open": pack(np.insert(np.ones(len(tokens), np.int8), pad_positions, 0)),
        "n_open": pack(n_tokens),
        "doc_id": block.column("doc_id"),
        "n_tokens": block.column("n_tokens"),
        "n_known": to_single_list_array(
            np.add.reduceat((counts > 0)[tokens], starts, dtype=np.int64)
        ),
        "log_counts": to_single_list_array(
            np.add.reduceat(np.log10(counts + 1.0)[tokens], starts)
        ),
        "score": to_single_list_array(np.zeros(len(n_tokens))),
    }


def open_ngrams(block: Part, n: int, back: int = 0) -> list[np.ndarray]:
    """Return the n-gram ending `back` positions before each unscored token, as `n` id columns."""
    ids = block["ids"]
    starts = np.flatnonzero(block["is_open"][back + n - 1 :] > 0)
    return [ids[i:].take(starts, mode="clip") for i in range(n)]


def open_contexts(block: Part, n: int) -> list[np.ndarray]:
    return open_ngrams(block, n - 1, back=1)


def endings(shard: Part, n: int) -> list[np.ndarray]:
    """Return the length-`n` suffix of each (n + 1)-gram in a shard."""
    return [shard[f"key_{i + 1}"] for i in range(n)]


def good_turing_discounts(count_of_counts: Mapping[int, int], limit: int) -> np.ndarray:
    """Return the fixed-point amount to subtract from each count from 0 to `limit + 1`, using Katz's form of the
    Good-Turing estimate.

    Counts above `limit` are not discounted, nor are counts whose discount ratio is undefined or outside (0, 1).
    """
    losses = np.zeros(limit + 2, np.int64)
    correction = (
        (limit + 1) * count_of_counts.get(limit + 1, 0) / count_of_counts[1]
        if count_of_counts.get(1)
        else 1
    )
    for count in range(1, limit + 1):
        if correction < 1 and count_of_counts.get(count):
            estimate = (
                (count + 1) * count_of_counts.get(count + 1, 0) / count_of_counts[count]
            )
            discount = (estimate / count - correction) / (1 - correction)
            if 0 < discount < 1:
                losses[count] = int((1 - discount) * count * FIXED_POINT_SCALE)
    return losses


def _to_fixed_point(counts: np.ndarray) -> np.ndarray:
    return counts * np.int64(FIXED_POINT_SCALE)


def lost(counts: np.ndarray, losses: np.ndarray) -> np.ndarray:
    return losses.take(counts, mode="clip")


def kept(counts: np.ndarray, losses: np.ndarray) -> np.ndarray:
    return _to_fixed_point(counts) - lost(counts, losses)


def score_at_order(
    block: Part,
    n: int,
    losses: Mapping[int, np.ndarray],
    n_shards: int,
    root: tuple[int, int],
) -> dict:
    """Apply one Katz backoff step to a block already joined with the table entries for its unscored tokens.

    Each unscored token incurs the backoff weight of the higher-order context in which it was unseen. If its n-gram
    has a count, it also gets that n-gram's probability and is marked as scored. `root` holds the total count and the
    fixed-point reserved mass of the empty context, which scores all remaining tokens: its reserved mass gives the
    out-of-vocabulary probability.
    """

    def get_key_indices(keys: list[np.ndarray]) -> np.ndarray:
        return DistinctKeys(keys, n_shards).of_rows()

    discounted = kept(block["count"], losses[n])[get_key_indices(open_ngrams(block, n))]
    if n == 1:
        total = np.full(len(discounted), root[0] * FIXED_POINT_SCALE)
        discounted = np.where(discounted, discounted, root[1])
    else:
        total = _to_fixed_point(
            block["total"][get_key_indices(open_contexts(block, n))]
        )
    factor = np.divide(
        discounted, total, out=np.ones(len(discounted)), where=discounted > 0
    )
    if n + 1 in losses:
        context_idx = get_key_indices(open_contexts(block, n + 1))
        matched = np.flatnonzero(block["longer_total"][context_idx])
        context_idx = context_idx[matched]
        total = total[matched]
        reserved_mass = block["freed"][context_idx] / _to_fixed_point(
            block["longer_total"][context_idx]
        )
        factor[matched] *= reserved_mass / (
            (total - block["covered"][context_idx]) / total
        )

    scores = block.column("score").flatten().to_numpy()
    unseen = np.flatnonzero(discounted == 0)
    doc_idx = np.repeat(np.arange(len(scores)), block["n_open"])
    open_idx = np.flatnonzero(block["is_open"] > 0)[unseen]
    is_open, is_needed = np.zeros((2, len(block["ids"])), bool)
    is_open[open_idx] = True
    for offset in range(n):
        is_needed[open_idx - offset] = True
    return {
        "part": np.int32([block.number]),
        "ids": pack(block["ids"][is_needed]),
        "is_open": pack(is_open[is_needed]),
        "n_open": pack(np.bincount(doc_idx[unseen], minlength=len(scores))),
        **{name: block.column(name) for name in DOC_COLUMNS},
        "score": to_single_list_array(
            scores + np.bincount(doc_idx, np.log10(factor), len(scores))
        ),
    }
