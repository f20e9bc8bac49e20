"""Bitwise majority voting over hashes, and Hamming distance search among fingerprints that share a join key."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayscope.llm.kernels.arrays import list_sizes, slice_by_budget, ranges

_HASHES_PER_BATCH = 500_000
_PAIRS_PER_BATCH = 1_000_000
_HOT_KEY_MATCH_THRESHOLD = 32


def majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Compute the SimHash of each list of 64-bit hashes: a bit is set if it is set in more than half of them."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    sizes = list_sizes(hash_lists)
    majority = np.zeros((len(sizes), 64), bool)
    for batch in slice_by_budget(sizes + 256, _HASHES_PER_BATCH):
        hashes = hash_lists[batch].flatten().to_numpy()
        n_lists = len(sizes[batch])
        bin_offsets = np.repeat(np.arange(n_lists) * 256, sizes[batch])
        for byte in range(8):
            byte_counts = np.bincount(
                bin_offsets + (hashes >> 8 * byte & 255), minlength=n_lists * 256
            )
            votes = byte_counts.reshape(n_lists, 256) @ byte_to_bits
            majority[batch, 8 * byte : 8 * byte + 8] = 2 * votes > sizes[batch, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each `a[i]` and `b[i]` in place. `root` maps each item to the smallest member of its set."""
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root[:] = grandparent


class _JoinIndex(NamedTuple):
    """Equi-join index: left row `i` matches the `n_partners[i]` rows of `right` starting at `first[i]`."""

    right: np.ndarray
    first: np.ndarray
    n_partners: np.ndarray


def _build_join_index(
    key: np.ndarray, is_right: np.ndarray, node_ids: np.ndarray
) -> _JoinIndex:
    order = np.argsort(key[is_right], kind="stable")
    starts, ends = (
        np.searchsorted(key[is_right][order], key[~is_right], side)
        for side in ("left", "right")
    )
    return _JoinIndex(node_ids[is_right][order], starts, ends - starts)


def _build_candidate_joins(
    tile: np.ndarray,
    is_right: np.ndarray,
    node_ids: np.ndarray,
    bits: np.ndarray,
    max_distance: int,
) -> list[_JoinIndex]:
    """Build equi-joins that together cover every pair within `max_distance` in each tile.

    In a very large corpus, many unrelated fingerprints share a signature by chance. Fingerprints within `max_distance`
    also match under at least one of `max_distance + 1` interleaved bit masks, so skewed tiles are joined once per
    mask, with the masked bits added to the join key, if that yields fewer candidate pairs.
    """
    tile_join = _build_join_index(tile, is_right, node_ids)
    if tile_join.n_partners.sum() <= _HOT_KEY_MATCH_THRESHOLD * len(tile):
        return [tile_join]
    masks = (
        sum(1 << bit for bit in range(start, 64, max_distance + 1))
        for start in range(max_distance + 1)
    )
    masked_joins = [
        _build_join_index(
            tile.view(np.uint64) ^ (bits & np.uint64(mask)), is_right, node_ids
        )
        for mask in masks
    ]
    return min(
        [tile_join],
        masked_joins,
        key=lambda joins: sum(join.n_partners.sum() for join in joins),
    )


def _spanning_edges(
    tile: np.ndarray, is_right: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    bits = nodes.view(np.uint64)
    left = node_ids[~is_right]
    root = np.arange(len(nodes))
    for right, starts, n_matches in _build_candidate_joins(
        tile, is_right, node_ids, bits[node_ids], max_distance
    ):
        for batch in slice_by_budget(n_matches, _PAIRS_PER_BATCH):
            a = np.repeat(left[batch], n_matches[batch])
            b = right[ranges(starts[batch], n_matches[batch])]
            is_close = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
            _union_sets(root, a[is_close], b[is_close])
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[root[has_parent]]})


def spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Join the left and right rows of each tile and verify the candidate pairs by Hamming distance.

    Input rows `(tile, is_right, fingerprint)` must be sorted by tile. Yields edges `(a, b)` that form the same
    connected components as the verified pairs. The number of edges never exceeds the number of input rows.
    """
    pending = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if pending:
            columns = [
                np.concatenate(pair) for pair in zip(pending, columns, strict=True)
            ]
        if len(tile := columns[0]):
            # Buffer the last tile, since it may continue in the next batch.
            last_tile_start = np.searchsorted(tile, tile[-1])
            pending = [column[last_tile_start:] for column in columns]
            yield _spanning_edges(
                *(column[:last_tile_start] for column in columns), max_distance
            )
    if pending:
        yield _spanning_edges(*pending, max_distance)
