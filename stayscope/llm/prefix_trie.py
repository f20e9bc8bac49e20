"""Build a trie of conversations to find shared prefixes and the tokens that sharing them saves.

Conversations are sorted by their turns and range-partitioned into shards at sampled bounds. A node that spans two
shards lies on the path of the bound between them. The trie of the bounds' paths, the *skeleton*, is therefore
broadcast: each shard computes all other nodes in one traversal and emits partial aggregates for the skeleton nodes,
which are then merged. Bounds include the id, so even identical conversations are spread across shards.

Turns are compared by 128 bits of their SHA-256, so no text is shuffled for the trie.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    left,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stayscope.llm.expressions import text_or_empty
from stayscope.llm.frames import limit_arrow_batch_size
from stayscope.llm.kernels.trie import (
    DIGEST_BYTES,
    WALK_SCHEMA,
    Skeleton,
    TrieWalker,
    to_record_batches,
    iter_rows,
)
from stayscope.sources.storage import delete_staged, create_local_df, materialize, stage

TURNS_PER_SHARD = 1_000_000
# Caps the broadcast size: range bounds are truncated to fit. This can skew shards, but does not affect results.
MAX_SKELETON_NODES = 1_000_000
_MAX_SHARDS = 50_000
_SAMPLES_PER_SHARD = 20

_PATH_SCHEMA = "shard int, path binary, weights array<bigint>, conv_id bigint"
_SUM_COLUMNS = ("n_convs", "n_children", "n_forks", "saved")


@dataclass(frozen=True)
class PrefixTrie:
    """`nodes` has one row per distinct prefix of turns, including the empty prefix: its key `node`, its `parent` and
    `depth`, the smallest `conv_id` of its `n_convs` conversations, `parent_conv_id`, `n_children`, and its subtree's
    `n_leaves` and `saved_tokens`, the number of tokens saved by processing each node's last text only once.

    `endings` has the `conv_ids` that end at each `node`, in ascending, non-overlapping chunks of bounded size.
    """

    nodes: DataFrame
    endings: DataFrame


def collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each `conv_id`'s turns into a `messages` array of `role` and `text`; nulls become empty strings.

    Messages are ordered by `turn`, nulls first, then by role and text. Duplicate rows are kept as separate turns.
    """
    turn = struct(
        "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    messages = transform(
        sort_array(collect_list(turn)), lambda message: message.dropFields("turn")
    )
    return turns.groupBy("conv_id").agg(messages.alias("messages"))


def _build_paths(
    conversations: DataFrame, weight_fn: Callable[[Column], Column]
) -> DataFrame:
    def hash_message(message: Column) -> Column:
        role, text = (coalesce(message[name], lit("")) for name in ("role", "text"))
        return left(
            sha2(concat_ws(":", octet_length(role), role, text), 256),
            lit(2 * DIGEST_BYTES),
        )

    messages = coalesce("messages", array())
    weights = transform(
        messages,
        lambda message: weight_fn(coalesce(message["text"], lit(""))).cast("long"),
    )
    path = unhex(array_join(transform(messages, hash_message), ""))
    valid_conversations = conversations.where("conv_id IS NOT NULL")
    return valid_conversations.select(
        path.alias("path"), weights.alias("weights"), col("conv_id").cast("long")
    )


def _choose_range_bounds(
    paths: DataFrame, n_shards: int | None
) -> list[tuple[bytes, int, list[int]]]:
    """Pick evenly spaced `(path, conv_id, weights)` bounds from a sorted sample weighted by conversation length."""
    n_nodes = size("weights") + 1
    total = paths.agg(F.sum(n_nodes)).first()[0] or 1
    n_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = min(
        n_shards or max(n_partitions, math.ceil(total / TURNS_PER_SHARD)), _MAX_SHARDS
    )
    n_samples = n_shards * _SAMPLES_PER_SHARD
    max_depth = MAX_SKELETON_NODES // n_shards
    sampled = paths.where(
        pmod(xxhash64("conv_id", "path"), lit(total)) < n_nodes.cast("long") * n_samples
    )
    truncated = sampled.select(
        substring("path", 1, max_depth * DIGEST_BYTES),
        "conv_id",
        F.slice("weights", 1, max_depth),
    )
    sample = sorted(iter_rows(truncated.limit(2 * n_samples).toArrow().to_batches()))
    bound_indices = {len(sample) * shard // n_shards for shard in range(1, n_shards)}
    return [bound for i, bound in enumerate(sample) if i in bound_indices]


def _walk_shards(
    paths: DataFrame, bounds: list[tuple[bytes, int, list[int]]]
) -> DataFrame:
    spark = paths.sparkSession
    # Broadcast a plain tuple so that executors without this package can deserialize it.
    skeleton_bc = spark.sparkContext.broadcast(
        tuple(Skeleton.of([(path, conv_id) for path, conv_id, _ in bounds]))
    )

    @arrow_udf("int")
    def shard_of(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        return pa.array(
            map(
                Skeleton(*skeleton_bc.value).shard_of,
                path.to_pylist(),
                conv_id.to_pylist(),
            ),
            pa.int32(),
        )

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard, rows in groupby(iter_rows(batches), itemgetter(0)):
            walker = TrieWalker(Skeleton(*skeleton_bc.value), shard)
            for _, *row in rows:
                yield from walker.visit(*row)
            yield from walker.close()

    # Each shard ends on its upper bound's path, where the next starts, so every node is created in exactly one shard.
    boundary_rows = [
        (shard, path, weights, None) for shard, (path, _, weights) in enumerate(bounds)
    ]
    return (
        create_local_df(spark, boundary_rows, _PATH_SCHEMA)
        .unionByName(
            limit_arrow_batch_size(paths).withColumn(
                "shard", shard_of("path", "conv_id")
            )
        )
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "path", "conv_id")
        .mapInArrow(
            lambda batches: to_record_batches(walk_partition(batches), WALK_SCHEMA),
            from_arrow_schema(WALK_SCHEMA),
        )
    )


def build_prefix_trie(
    conversations: DataFrame,
    weight_fn: Callable[[Column], Column] = length,
    n_shards: int | None = None,
) -> PrefixTrie:
    """Build the trie from `conv_id` and `messages`. `weight_fn` counts a text's tokens, by default its code points.

    A null role or text is treated as empty, and null or empty `messages` end at the root. Rows with a null id are
    dropped; duplicate rows are counted separately. Other columns are ignored, and an empty input produces no
    nodes. Texts may be of any length, but each conversation must fit in a single task.
    """
    paths = stage(_build_paths(conversations, weight_fn), "trie-paths")
    shard_results = stage(
        _walk_shards(paths, _choose_range_bounds(paths, n_shards)), "trie"
    )
    delete_staged(paths)

    partials = shard_results.where("in_skeleton").groupBy("node", "parent", "depth")
    skeleton = materialize(
        partials.agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )
    parents = broadcast(
        skeleton.selectExpr("node AS parent", "conv_id AS skeleton_conv_id")
    )
    nodes = (
        shard_results.where("NOT in_skeleton")
        .unionByName(skeleton, allowMissingColumns=True)
        .join(parents, "parent", "left")
        .selectExpr(
            "node",
            "parent",
            "conv_id",
            "depth",
            "coalesce(parent_conv_id, skeleton_conv_id) AS parent_conv_id",
            "n_convs",
            "n_children",
            "n_forks + 1 AS n_leaves",
            "saved AS saved_tokens",
        )
    )
    return PrefixTrie(
        nodes, shard_results.where("in_skeleton IS NULL").select("node", "conv_ids")
    )


def with_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Add `ends_sha256` to each node: the SHA-256 of the ascending, comma-separated conversation ids ending there.

    Hashing is sequential, so a single task streams all of a node's id chunks, holding only a few at a time.
    """
    schema = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for node, node_chunks in groupby(iter_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(node_chunks):
                digest.update((f",{ids}" if i else ids).encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    chunks = trie.endings.repartition("node").sortWithinPartitions("node", "conv_ids")
    id_strings = chunks.select(
        "node", array_join(col("conv_ids").cast("array<string>"), ",").alias("ids")
    )
    digests = id_strings.mapInArrow(
        lambda batches: to_record_batches(hash_ids(batches), schema),
        from_arrow_schema(schema),
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )
