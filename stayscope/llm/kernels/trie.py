"""Traverse a sorted shard of conversation paths and aggregate statistics per trie node.

A *path* is the concatenation of a conversation's turn digests, so paths with a common prefix sort together.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa

DIGEST_BYTES = 16
ROOT = b""
_IDS_PER_ROW = 10_000

# A row holds a complete node, a shard's partial aggregate for a skeleton node, or a chunk of the IDs of the
# conversations that end at a node.
WALK_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "parent": pa.binary(),
        "in_skeleton": pa.bool_(),
        "conv_ids": pa.list_(pa.int64()),
    }
    | dict.fromkeys(
        [
            "depth",
            "conv_id",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_forks",
            "saved",
        ],
        pa.int64(),
    )
)


def split_turn_digests(path: bytes) -> list[bytes]:
    return [
        path[start : start + DIGEST_BYTES]
        for start in range(0, len(path), DIGEST_BYTES)
    ]


def child_of(node: bytes, turn: bytes) -> bytes:
    return blake2b(node + turn, digest_size=DIGEST_BYTES).digest()


class Skeleton(NamedTuple):
    """The sorted `(path, conv_id)` upper bounds of the shards, and the trie nodes along those boundary paths."""

    splitters: list[tuple[bytes, int]]
    nodes: set[bytes]

    @classmethod
    def of(cls, splitters: list[tuple[bytes, int]]) -> "Skeleton":
        paths = (
            accumulate(split_turn_digests(path), child_of, initial=ROOT)
            for path, _ in splitters
        )
        return cls(splitters, {node for path in paths for node in path})

    def shard_of(self, path: bytes, conv_id: int) -> int:
        return bisect_left(self.splitters, (path, conv_id))


@dataclass(slots=True)
class _OpenNode:
    """A node on the traversal stack. `is_new` is false if an earlier shard already counted it. `n_forks` and `saved`
    are subtree totals. Every child after the first counts as a fork, so the subtree has `n_forks + 1` leaves.
    """

    node: bytes
    turn: bytes
    is_new: bool
    weight: int = 0
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_forks: int = 0
    saved: int = 0
    finished_children: list[dict] = field(default_factory=list)

    def add_members(self, conv_id: int | None, n_convs: int) -> None:
        if n_convs:
            self.conv_id = min(self.conv_id, conv_id) if self.n_convs else conv_id
            self.n_convs += n_convs


class TrieWalker:
    """Traverses a shard's paths in sorted order, resuming from the previous shard's boundary path."""

    def __init__(self, skeleton: Skeleton, shard: int):
        self._skeleton = skeleton
        self._open = [_OpenNode(ROOT, b"", is_new=not shard)]
        self._ending = []
        for turn in (
            split_turn_digests(skeleton.splitters[shard - 1][0]) if shard else ()
        ):
            self._open.append(
                _OpenNode(child_of(self._open[-1].node, turn), turn, is_new=False)
            )

    def visit(
        self, path: bytes, weights: Sequence[int], conv_id: int | None
    ) -> Iterator[dict]:
        """Advance to the end of `path` and yield any completed rows. No conversation is counted if `conv_id` is None."""
        turns, prefix_len = split_turn_digests(path), 0
        while (
            prefix_len < min(len(turns), len(self._open) - 1)
            and self._open[prefix_len + 1].turn == turns[prefix_len]
        ):
            self._open[prefix_len + 1].weight = weights[prefix_len]
            prefix_len += 1
        if prefix_len < len(turns) or len(self._ending) == _IDS_PER_ROW:
            self._open[prefix_len].n_forks += prefix_len < len(self._open) - 1
            yield from self.close(prefix_len + 1)
        for turn, weight in zip(turns[prefix_len:], weights[prefix_len:], strict=True):
            self._open[-1].n_children += 1
            self._open.append(
                _OpenNode(child_of(self._open[-1].node, turn), turn, True, weight)
            )
        if conv_id is not None:
            self._open[-1].add_members(conv_id, 1)
            self._ending.append(conv_id)

    def close(self, depth: int = 0) -> Iterator[dict]:
        """Flush buffered conversation IDs, pop the nodes at `depth` or deeper, and yield any completed rows."""
        if self._ending:
            yield {"node": self._open[-1].node, "conv_ids": self._ending}
            self._ending = []
        while len(self._open) > depth:
            current = self._open.pop()
            current.saved += (current.n_convs - current.is_new) * current.weight
            yield from (
                child | {"parent_conv_id": current.conv_id}
                for child in current.finished_children
            )
            row = {
                name: getattr(current, name)
                for name in ("node", "conv_id", "n_convs", "n_children", "n_forks")
            }
            row |= {
                "saved": current.saved,
                "depth": len(self._open),
                "in_skeleton": current.node in self._skeleton.nodes,
            }
            if self._open:
                parent = self._open[-1]
                parent.add_members(current.conv_id, current.n_convs)
                parent.n_forks += current.n_forks
                parent.saved += current.saved
                row["parent"] = parent.node
                if parent.node not in self._skeleton.nodes:
                    parent.finished_children.append(row)
                    continue
            yield row


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 1_000)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
