"""Varint encoding and hash partitioning for columns of non-negative integers."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from stayscope.llm.kernels.arrays import binary_array, flat_bytes, ranges

_MIXER = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
_COMMON_BITS = 14
# Process long columns in batches so that temporary arrays stay in the CPU cache.
_STEP = 1 << 15
# Four varint bytes are processed as one 32-bit *lane*. Each byte has seven payload bits and a continuation bit.
_LANE_BITS = 28
_DIGITS = 0x7F7F7F7F
_FLAGS = 0x80808080


def _batch_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def _to_varint_lanes(values: np.ndarray, n_lanes: int) -> np.ndarray:
    """Encode each value as a varint, zero-padded to a row of `n_lanes` lanes."""
    lanes = np.empty((len(values), n_lanes), "<u4")
    for i in range(n_lanes):
        lane = values.astype(np.uint32)
        lane = lane & 0x3FFF | lane << 2 & 0x3FFF0000
        lane += lane & 0x3F803F80
        lane |= (lane >> 8 | lane >> 16 | lane >> 24) + _DIGITS & _FLAGS
        if i + 1 < n_lanes:
            values = values >> _LANE_BITS
            lane |= (values > 0) * np.uint32(_FLAGS)
        lanes[:, i] = lane
    return lanes


def _encode_varints(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the varint-encoded bytes and the byte offset of each value index in `bounds`."""
    n_bits = int(values.max()).bit_length()
    if n_bits <= 7:
        return values.astype(np.uint8), bounds
    padded = _to_varint_lanes(values, -(-n_bits // _LANE_BITS)).view(np.uint8)
    is_used = padded != 0
    is_used[:, 0] = True
    used_idx = np.flatnonzero(is_used)
    return padded.take(used_idx, mode="clip"), np.searchsorted(
        used_idx, bounds * padded.shape[1]
    )


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Encode each slice between consecutive `bounds` as base-128 varints, so that small values take one byte."""
    bounds = np.asarray((0, len(values)) if bounds is None else bounds)
    buffers = [np.empty(0, np.uint8)]
    offsets = np.zeros(len(bounds), np.int64)
    size = 0
    for batch in _batch_slices(len(values), _STEP):
        bounds_slice = slice(
            *np.searchsorted(bounds, (batch.start, batch.stop), side="right")
        )
        buffer, ends = _encode_varints(
            values[batch], bounds[bounds_slice] - batch.start
        )
        buffers.append(buffer)
        offsets[bounds_slice] = size + ends
        size += len(buffer)
    return binary_array(np.concatenate(buffers), offsets).cast(pa.binary())


def _decode_varints_at(lanes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the varints at byte offsets `starts`, where `lanes[i]` is the lane starting at byte `i`."""
    lane = lanes.take(starts, mode="clip")
    stop_bits = ~lane & _FLAGS
    lane &= (stop_bits ^ stop_bits - 1) & _DIGITS
    lane -= lane >> 1 & 0x3F803F80
    values = (lane & 0x3FFF | lane >> 2 & 0xFFFC000).view(np.int32)
    if not stop_bits.all():
        long_idx = np.flatnonzero(stop_bits == 0)
        values = values.astype(np.int64)
        values[long_idx] |= (
            _decode_varints_at(lanes, starts[long_idx] + 4).astype(np.int64, copy=False)
            << _LANE_BITS
        )
    return values


def _decode_varint_slice(
    data: np.ndarray, is_start: np.ndarray, batch: slice
) -> np.ndarray:
    """Decode the varints that start in `data[batch]`. The last one may extend up to two lanes past the slice."""
    buffer = data[batch.start : batch.stop + 8]
    if is_start[batch.start] and buffer.max() < 128:
        return data[batch]
    padded = np.concatenate((buffer, np.zeros(3, np.uint8)))
    return _decode_varints_at(
        np.ndarray(len(buffer), "<u4", padded, strides=1).copy(),
        np.flatnonzero(is_start[batch]),
    )


def unpack(packed: pa.Array) -> np.ndarray:
    """Decode varint byte strings into one flat array of int32, or int64 if any value spans multiple lanes."""
    data, _ = flat_bytes(packed)
    if data.max(initial=0) < 128:
        return data.astype(np.int32)
    is_start = np.ones(len(data), bool)
    np.less(data[:-1], 128, out=is_start[1:])
    values = np.empty(np.count_nonzero(is_start), np.int32)
    count = 0
    for batch in _batch_slices(len(data), 2 * _STEP):
        decoded = _decode_varint_slice(data, is_start, batch)
        values = values.astype(np.result_type(values, decoded), copy=False)
        values[count : count + len(decoded)] = decoded
        count += len(decoded)
    return values


def to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


class Part:
    """Rows that share a `part` number. Indexing by name decodes a packed column across its non-null rows, in order."""

    def __init__(self, number: int, rows: pa.Table):
        self.number = number
        self._rows = rows
        self._unpacked = {}

    def column(self, name: str) -> pa.Array:
        return self._rows[name].drop_null().combine_chunks()

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._unpacked:
            self._unpacked[name] = unpack(self.column(name))
        return self._unpacked[name]

    def keys(self, width: int) -> list[np.ndarray]:
        return [self[f"key_{i}"] for i in range(width)]


def iter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
    """Yield a task's parts one at a time. Rows with the same `part` must be contiguous."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch["part"].to_numpy(), prepend=-1))
            yield from (
                batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
            )

    for number, rows in groupby(iter_runs(), lambda run: run["part"][0].as_py()):
        yield Part(number, pa.Table.from_batches(list(rows)))
    pa.default_memory_pool().release_unused()


class DistinctKeys:
    """Deduplicated composite keys, grouped by shard. The relative order of two keys never depends on the other keys.

    If `wave` is `(i, n)`, the shards are split into n ranges and only the keys in range i are kept.
    """

    def __init__(
        self,
        keys: Sequence[np.ndarray],
        n_shards: int = 1,
        wave: tuple[int, int] = (0, 1),
    ):
        self._shard_shift = 63 - n_shards.bit_length()
        index_mask = (1 << len(keys[0]).bit_length()) - 1
        # Sorting ranks with the row index packed into their low bits is many times faster than `np.lexsort`.
        sort_keys = self._tagged_ranks(keys, n_shards, wave, index_mask)
        sort_keys.sort()
        order = sort_keys & index_mask
        sort_keys -= order
        self._arrange(keys, order)
        # Fall back to an exact sort for the few distinct keys whose ranks collide once those bits are dropped.
        collisions = np.unique(
            sort_keys[1:][self._is_first[1:] & (sort_keys[1:] == sort_keys[:-1])]
        )
        starts = np.searchsorted(sort_keys, collisions)
        positions = ranges(
            starts, np.searchsorted(sort_keys, collisions, side="right") - starts
        )
        tied_keys = [column[order[positions]] for column in keys]
        self._rearrange(
            keys,
            positions,
            order[positions][
                np.lexsort([*tied_keys, self._ranks(tied_keys, n_shards)])
            ],
        )
        self._shard_starts = np.searchsorted(
            sort_keys, np.arange(n_shards + 1) << self._shard_shift
        )

    def _tagged_ranks(
        self,
        keys: Sequence[np.ndarray],
        n_shards: int,
        wave: tuple[int, int],
        index_mask: int,
    ) -> np.ndarray:
        low, high = (
            -(-i * n_shards // wave[1]) << self._shard_shift
            for i in (wave[0], wave[0] + 1)
        )
        sort_keys = np.empty(len(keys[0]), np.int64)
        count = 0
        for batch in _batch_slices(len(sort_keys), _STEP):
            rank = self._ranks([column[batch] for column in keys], n_shards)
            rank &= ~index_mask
            rank |= np.arange(batch.start, batch.stop)
            if wave[1] > 1:
                rank = rank.compress((low <= rank) & (rank < high))
            sort_keys[count : count + len(rank)] = rank
            count += len(rank)
        return sort_keys[:count]

    def _ranks(self, keys: Sequence[np.ndarray], n_shards: int) -> np.ndarray:
        """Rank keys by shard, then by first column if it is small (so that packets compress well), then by hash."""
        rank = np.zeros(len(keys[0]), np.int64)
        for column in keys:
            rank ^= column
            rank *= _MIXER
        hashes = rank.view(np.uint64)
        prefix = ((hashes >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
        prefix <<= _COMMON_BITS
        prefix |= np.minimum(keys[0], (1 << _COMMON_BITS) - 1)
        prefix <<= self._shard_shift - _COMMON_BITS
        hashes <<= n_shards.bit_length()
        hashes >>= 64 - self._shard_shift + _COMMON_BITS
        rank |= prefix
        return rank

    def _arrange(self, keys: Sequence[np.ndarray], order: np.ndarray) -> None:
        self._order, self._ordered = order, [
            column.take(order, mode="clip") for column in keys
        ]
        self._is_first = _differs_from_previous(self._ordered)

    def _rearrange(
        self, keys: Sequence[np.ndarray], positions: np.ndarray, rows: np.ndarray
    ) -> None:
        self._order[positions] = rows
        for ordered, column in zip(self._ordered, keys, strict=True):
            ordered[positions] = column[rows]
        self._is_first[positions] = _differs_from_previous(
            [column[rows] for column in keys]
        )

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.flatnonzero(self._is_first)

    def of_rows(self) -> np.ndarray:
        """Return the inverse index, which maps each input row to the position of its distinct key."""
        inverse = np.empty(len(self._order), np.int32)
        sorted_idx = self._is_first.astype(np.int32)
        sorted_idx[:1] = 0
        inverse[self._order] = np.cumsum(sorted_idx, out=sorted_idx)
        return inverse

    def columns(self) -> dict[str, np.ndarray]:
        return {
            f"key_{i}": column.take(self._starts, mode="clip")
            for i, column in enumerate(self._ordered)
        }

    def sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(self._order) + 1, np.int64)
        prefix_sums[1:] = values.take(self._order, mode="clip")
        np.cumsum(prefix_sums, out=prefix_sums)
        sums = prefix_sums.take(self._starts, mode="clip")
        np.subtract(sums[1:], sums[:-1], out=sums[:-1])
        sums[-1:] = prefix_sums[-1] - sums[-1:]
        return sums

    def packets(
        self, sender: int, columns: Mapping[str, np.ndarray]
    ) -> dict[str, pa.Array]:
        """Pack columns that have one value per distinct key into one row per non-empty shard."""
        starts = np.searchsorted(self._starts, self._shard_starts)
        shards = np.flatnonzero(np.diff(starts))
        bounds = np.append(starts[shards], starts[-1])
        header = {
            "part": shards.astype(np.int32),
            "sender": np.full(len(shards), sender, np.int32),
            "size": np.diff(bounds),
        }
        return header | {name: pack(values, bounds) for name, values in columns.items()}


def _differs_from_previous(columns: Sequence[np.ndarray]) -> np.ndarray:
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs
