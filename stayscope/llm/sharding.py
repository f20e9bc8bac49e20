"""Assign documents to shards with a consistent-hashing lookup table, so that resharding moves few documents.

Each shard has its own preference order over the slots of a prime-sized table, and shards claim their preferred free
slot round-robin (Eisenbud et al., "Maglev", 2016). Slot counts then differ by at most one, and adding or
removing a shard leaves most other slots unchanged. A row's slot is a hash of its key.
"""

import hashlib
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    split,
    when,
    xxhash64,
)

from stayscope.llm.expressions import text_or_empty
from stayscope.llm.frames import unique_column_name

TABLE_SIZE = 65_537
# The table is broadcast. This limit allows 100 slots per shard for 20,000 shards.
MAX_TABLE_SIZE = 2_100_000


def _offset_and_skip(shard: int, size: int) -> tuple[int, int]:
    """Return a shard's first slot and probe step. The size is prime, so the probe sequence visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    return (
        int.from_bytes(digest[:8]) % size,
        int.from_bytes(digest[8:16]) % (size - 1) + 1,
    )


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard table. The result depends on the set of shard numbers, not on their order."""
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 1 <= len(shards) <= size:
        raise ValueError(
            f"A table of {size} slots takes 1 to {size} shards, not {len(shards)}"
        )
    preferences = {shard: _offset_and_skip(shard, size) for shard in shards}
    table: list = [None] * size
    for i in range(size):
        shard = shards[i % len(shards)]
        slot, skip = preferences[shard]
        while table[slot] is not None:
            slot = (slot + skip) % size
        table[slot], preferences[shard] = shard, (slot, skip)
    return table


def assign_shards(docs: DataFrame, table: list[int], key: str = "doc_id") -> DataFrame:
    """Add `slot` and `shard` to every row, without a shuffle.

    Rows with the same key share a shard. Rows with a null key are hashed by their text instead, to avoid skew.
    """
    slot_col = unique_column_name(docs, "slot")
    shard_col = unique_column_name(docs, "shard")
    shard_by_slot = split(lit(",".join(map(str, table))), ",").cast("array<int>")
    lookup = docs.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot).alias(slot_col, shard_col)
    )
    row_hash = when(col(key).isNotNull(), xxhash64(key)).otherwise(
        xxhash64(text_or_empty())
    )
    return (
        docs.withColumn(slot_col, pmod(row_hash, lit(len(table))).cast("int"))
        .join(broadcast(lookup), slot_col, "left")
        .withColumns({"slot": col(slot_col), "shard": col(shard_col)})
        .drop(slot_col, shard_col)
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new Parquet directory partitioned by `shard`, and read it back.

    A small shard becomes one file; a large or skewed one is split across tasks. Rows within a file are sorted by
    slot, which is unrelated to the input order.
    """
    ordered = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot", "doc_id"
    )
    ordered.write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
