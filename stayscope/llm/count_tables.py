"""Aggregation and key lookups for count tables with about as many keys as the corpus has words.

One Spark row per key would shuffle many times the size of the corpus. Instead, each row is a *part*: up to about a
million entries in packed columns, holding either a block of texts or a hash shard of a table. Keys are deduplicated
within each part before the shuffle, so a hot key that makes up a third of the corpus puts no more load on its shard
than any other key present in every part.

Shards can be processed in sequential *waves*, so that only one wave's shuffle files are on disk at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, sequence

from stayscope.llm.frames import stage_and_clean_shuffle
from stayscope.llm.kernels.arrays import sizes_to_offsets
from stayscope.llm.kernels.packets import (
    DistinctKeys,
    Part,
    to_single_list_array,
    pack,
    iter_parts,
)
from stayscope.sources.storage import delete_staged

ENTRIES_PER_PART = 900_000
_MAX_PARTS_PER_TASK = 8

# Each part is a multi-megabyte row, so Parquet must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

Keys = list[np.ndarray]
Values = dict[str, np.ndarray]
DerivedColumns = Mapping[str, Callable[[int, Values], np.ndarray]]


@dataclass(frozen=True)
class Parts:
    """Rows with a `part` number below `count`. For a table, `count` is the number of shards."""

    rows: DataFrame
    count: int

    def map(
        self, func: Callable[[Part], Mapping[str, object]], schema: str
    ) -> DataFrame:
        """Apply `func` to each part. It must return its output rows as a mapping of column name to values."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(pa.record_batch, map(func, iter_parts(batches)))

        return self.rows.mapInArrow(map_batches, schema)

    def receive(self, *packets: DataFrame) -> "Parts":
        """Co-locate each part with the packets addressed to it, sorted by sender."""
        rows = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            packets,
            self.rows,
        )
        n_tasks = max(
            _shuffle_partitions(rows.sparkSession),
            math.ceil(self.count / _MAX_PARTS_PER_TASK),
        )
        return Parts(
            rows.repartitionById(n_tasks, "part").sortWithinPartitions(
                "part", "sender"
            ),
            self.count,
        )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_shard_count(spark: SparkSession, n_entries: int) -> int:
    return max(_shuffle_partitions(spark), math.ceil(n_entries / ENTRIES_PER_PART))


def stage_parts(df: DataFrame, purpose: str) -> DataFrame:
    """Write parts to the shared staging directory and clean up their upstream shuffle files."""
    return stage_and_clean_shuffle(df, purpose, _LARGE_ROW_WRITE_OPTIONS)


def _key_names(width: int) -> list[str]:
    return [f"key_{i}" for i in range(width)]


def _packed_schema(names: Iterable[str]) -> str:
    return ", ".join(f"{name} binary" for name in names)


def _sender_offsets(shard: Part) -> np.ndarray:
    """Return each sender's start offset in the keys a shard received, followed by the final end offset."""
    return sizes_to_offsets(shard.column("size").to_numpy())


def _aggregate_shards(
    source: Parts,
    entries: Callable[[Part], tuple[Keys, Values]],
    width: int,
    names: Sequence[str],
    n_shards: int,
    derived: DerivedColumns,
    wave: tuple[int, int],
    wanted: Mapping[str, str],
) -> DataFrame:
    """Aggregate and stage one wave's shards. If `wanted` is non-empty, add per-sender lookup results as `answers`."""

    def pre_aggregate(part: Part) -> dict:
        keys, values = entries(part)
        distinct = DistinctKeys(keys, n_shards, wave)
        return distinct.packets(
            part.number,
            distinct.columns() | {name: distinct.sums(values[name]) for name in names},
        )

    def merge_partial_sums(shard: Part) -> dict:
        distinct = DistinctKeys(shard.keys(width))
        sums = {name: distinct.sums(shard[name]) for name in names}
        columns = (
            distinct.columns()
            | sums
            | {name: derive(shard.number, sums) for name, derive in derived.items()}
        )
        packed = {"part": np.int32([shard.number])} | {
            name: pack(values) for name, values in columns.items()
        }
        if wanted:
            row_indices = distinct.of_rows()
            values = [
                pack(columns[column].take(row_indices), _sender_offsets(shard))
                for column in wanted.values()
            ]
            responses = pa.StructArray.from_arrays(
                [shard.column("sender"), *values], ["part", *wanted]
            )
            packed["answers"] = to_single_list_array(responses)
        return packed

    packet_schema = f"part int, sender int, size long, {_packed_schema([*_key_names(width), *names])}"
    shard_schema = f"part int, {_packed_schema(dict.fromkeys([*_key_names(width), *names, *derived]))}"
    if wanted:
        shard_schema += f", answers array<struct<part int, {_packed_schema(wanted)}>>"
    return stage_parts(
        Parts(source.map(pre_aggregate, packet_schema), n_shards)
        .receive()
        .map(merge_partial_sums, shard_schema),
        "counts",
    )


def sum_by_key(
    source: Parts,
    entries: Callable[[Part], tuple[Keys, Values]],
    width: int,
    names: Sequence[str],
    n_shards: int,
    derived: DerivedColumns | None = None,
    n_waves: int = 1,
) -> Parts:
    """Sum the value columns `names` by a key of `width` columns and return the staged table.

    Each function in `derived` takes a shard's number and sums, and adds or replaces a column.
    """
    aggregate_wave = partial(
        _aggregate_shards,
        source,
        entries,
        width,
        names,
        n_shards,
        derived or {},
        wanted={},
    )
    return Parts(
        reduce(
            DataFrame.union,
            [aggregate_wave((wave, n_waves)) for wave in range(n_waves)],
        ),
        n_shards,
    )


def sum_by_key_with_lookup(
    source: Parts,
    entries: Callable[[Part], tuple[Keys, Values]],
    width: int,
    names: Sequence[str],
    n_shards: int,
    derived: DerivedColumns | None = None,
    **wanted: str,
) -> tuple[Parts, DataFrame]:
    """Return the `sum_by_key` table and the `look_up` response packets for the keys that `source` contributed.

    Each shard responds while it still holds its senders' keys, so they are shuffled and sorted only once.
    The table and the packets are staged separately, so either can be deleted on its own.
    """
    shards = _aggregate_shards(
        source, entries, width, names, n_shards, derived or {}, (0, 1), wanted
    )
    responses = stage_parts(
        shards.select(col("part").alias("sender"), inline("answers")), "answers"
    )
    table = stage_parts(shards.drop("answers"), "counts")
    delete_staged(shards)
    return Parts(table, n_shards), responses


def look_up(
    requesters: Parts,
    get_keys: Callable[[Part], Keys],
    table: Parts,
    n_waves: int = 1,
    **wanted: str,
) -> list[DataFrame]:
    """Look up each part's keys in `table` and return staged response packets for `requesters.receive`.

    For each `name="table_column"`, the packets hold that column's value for every requested key, in `DistinctKeys`
    order. Missing keys get zeros.

    If the requesting side is larger, each shard is replicated and the requesters are distributed across the replicas.
    """
    width = sum(name.startswith("key_") for name in table.rows.columns)
    n_shards = table.count
    n_replicas = max(1, requesters.count // table.count)

    def build_requests(wave: int, part: Part) -> dict:
        distinct = DistinctKeys(get_keys(part), n_shards, (wave, n_waves))
        return distinct.packets(part.number, distinct.columns())

    def build_responses(shard: Part) -> dict:
        senders = shard.column("sender")
        offsets = _sender_offsets(shard)
        # The shard's own row sorts first, so its keys precede the requested keys.
        stored, requested = np.split(
            DistinctKeys(shard.keys(width)).of_rows(),
            [len(shard["key_0"]) - offsets[-1]],
        )
        row_indices = np.full(len(stored) + len(requested), len(stored), np.int32)
        row_indices[stored] = np.arange(len(stored))
        row_indices = row_indices[requested]
        values = {
            name: pack(np.pad(shard[column], (0, 1))[row_indices], offsets)
            for name, column in wanted.items()
        }
        return {
            "part": senders,
            "sender": np.full(len(senders), shard.number, np.int32),
        } | values

    def look_up_wave(wave: int) -> DataFrame:
        first_replica = col("part") * n_replicas
        requests = requesters.map(
            partial(build_requests, wave),
            f"part int, sender int, size long, {_packed_schema(_key_names(width))}",
        )
        wave_rows = table.rows.filter(f"part * {n_waves}L div {n_shards} = {wave}")
        shards = wave_rows.select("part", *_key_names(width), *wanted.values())
        replicas = shards.withColumn(
            "part", explode(sequence(first_replica, first_replica + n_replicas - 1))
        )
        routed_requests = requests.withColumn(
            "part", first_replica + col("sender") % n_replicas
        )
        colocated = Parts(replicas, n_shards * n_replicas).receive(routed_requests)
        return stage_parts(
            colocated.map(
                build_responses, f"part int, sender int, {_packed_schema(wanted)}"
            ),
            "answers",
        )

    return list(map(look_up_wave, range(n_waves)))
