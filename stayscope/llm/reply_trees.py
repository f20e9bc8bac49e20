"""Convert reply trees into training conversations by selecting, formatting and masking each tree's best branches.

A tree is defined by edges `(tree_id, message_id, parent_id, score)`; a root has no parent. Each self-join doubles
the distance of every message's ancestor pointer (pointer jumping), so depth n takes log n rounds. These joins carry
only ids and sums. Texts are shuffled once, by tree; large trees are first pruned to their selected paths.

A null `tree_id` or `message_id` is treated as a regular id. A message whose parent is missing starts a path, and
messages whose ancestors form a cycle are excluded. Duplicate edges for a message are merged using the smallest
parent id and the highest score.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    desc_nulls_last,
    inline,
    lag,
    length,
    lit,
    nanvl,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from stayscope.llm.chat_template import ChatTemplate
from stayscope.llm.expressions import text_or_empty
from stayscope.llm.frames import stage_and_clean_shuffle
from stayscope.sources.storage import delete_staged, is_broadcastable

# A tree of up to this many rows is sent to one task in full. Larger trees are first pruned to their selected paths.
MAX_TREE_ROWS = 10_000


def _node_key(id_col: str) -> Column:
    return struct("tree_id", col(id_col).alias("message_id"))


def build_turn_edges(turns: DataFrame) -> DataFrame:
    """Link each message of a linear conversation `(tree_id, message_id)` to the previous one; null ids sort last."""
    previous_id = lag("message_id").over(
        Window.partitionBy("tree_id").orderBy(asc_nulls_last("message_id"))
    )
    distinct_turns = turns.select("tree_id", "message_id").distinct()
    return distinct_turns.withColumns(
        {"parent_id": previous_id, "score": lit(None).cast("double")}
    )


def _double_ancestor_distance(ancestors: DataFrame) -> DataFrame:
    """Extend each unresolved path segment with the segment that starts at its `above` ancestor."""
    # Both sides of the join are plain scans, so Spark can split a partition skewed by a message with many replies.
    extended = (
        ancestors.filter(col("above").isNotNull())
        .alias("low")
        .join(ancestors.alias("high"), col("low.above") == col("high.node"), "left")
        .select(
            "low.node",
            "high.above",
            *(
                (col(f"low.{name}") + coalesce(f"high.{name}", lit(0))).alias(name)
                for name in ("length", "n_scores", "total")
            ),
        )
    )
    return ancestors.filter(col("above").isNull()).unionByName(extended)


def _build_ancestor_tables(edges: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables: table `k` holds each message's `2 ** k`-th ancestor, `above`, and sums up to it.
    In the last table, the sums cover the full path of every message that does not lead into a cycle.
    """
    score = nanvl(col("score").cast("double"), lit(None))
    messages = edges.groupBy("tree_id", "message_id").agg(
        F.min("parent_id").alias("parent_id"), F.max(score).alias("best")
    )
    ancestors = messages.select(
        _node_key("message_id").alias("node"),
        when(col("parent_id").isNotNull(), _node_key("parent_id")).alias("above"),
        lit(1).cast("long").alias("length"),
        col("best").isNotNull().cast("long").alias("n_scores"),
        coalesce("best", lit(0.0)).alias("total"),
    )
    tables, prev_n_unresolved = [], None
    while True:
        tables.append(stage_and_clean_shuffle(ancestors, "ancestors"))
        n_unresolved = tables[-1].filter(col("above").isNotNull()).count()
        # In a tree every round resolves at least one path, so if none was resolved, the rest lead into cycles.
        if n_unresolved in (0, prev_n_unresolved):
            return tables
        ancestors = _double_ancestor_distance(tables[-1])
        prev_n_unresolved = n_unresolved


def select_best_paths(edges: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top `branches` root-to-leaf paths of each tree.

    Paths are ranked by mean score, ignoring nulls and NaN; ties go to the longer path, then the smaller leaf id.
    Returns `tree_id`, `branch` (the 1-based rank), `path_score`, `message_id` and `depth` (0-based).
    """
    tables = _build_ancestor_tables(edges)
    *jump_tables, full_paths = tables
    parents = tables[0].select(col("above").alias("node")).distinct()
    leaves = full_paths.filter(col("above").isNull()).join(parents, "node", "left_anti")
    order = desc_nulls_last("path_score"), desc("length"), asc("node")
    path_nodes = (
        leaves.withColumn("path_score", try_divide("total", "n_scores"))
        .withColumn(
            "branch",
            row_number().over(Window.partitionBy("node.tree_id").orderBy(*order)),
        )
        .filter(col("branch") <= branches)
        .select("branch", "path_score", "node", (col("length") - 1).alias("depth"))
    )
    # Add the ancestor of every node found so far, longest jump first. This visits each depth exactly once.
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = struct("node", "depth")
        ancestor = struct(
            col("above").alias("node"), (col("depth") - (1 << level)).alias("depth")
        )
        path_nodes = (
            path_nodes.join(jump_table.select("node", "above"), "node")
            .select("branch", "path_score", inline(array(current, ancestor)))
            .filter(col("depth") >= 0)
        )
    paths = stage_and_clean_shuffle(
        path_nodes.select(
            "node.tree_id", "branch", "path_score", "node.message_id", "depth"
        ),
        "paths",
    )
    delete_staged(*tables)
    return paths


def _prune_large_trees(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """Drop messages of large trees that are not on a selected path. Shuffling by message spreads a tree over tasks."""
    tree_sizes = messages.groupBy(col("tree_id").alias("large_tree")).count()
    large_trees = stage_and_clean_shuffle(
        tree_sizes.filter(col("count") > MAX_TREE_ROWS).drop("count"), "large-trees"
    )
    if large_trees.isEmpty():
        return messages
    path_nodes = paths.select(_node_key("message_id").alias("node"))
    is_on_path = _node_key("message_id") == col("node")
    if not is_broadcastable(large_trees):
        return messages.join(path_nodes, is_on_path, "left_semi")
    is_large = col("tree_id").eqNullSafe(col("large_tree"))
    large_tree_rows, other_rows = (
        messages.join(broadcast(large_trees), is_large, how)
        for how in ("left_semi", "left_anti")
    )
    return other_rows.unionByName(
        large_tree_rows.join(path_nodes, is_on_path, "left_semi")
    )


def _attach_messages_to_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each message with its `branch`, `path_score` and `depth`, once per path that contains it.

    A join would partition by message and require a second shuffle of the texts to group them by conversation.
    A window attaches the path positions within the tree's partition instead.
    """
    positions = paths.select(
        "tree_id", "message_id", struct("branch", "path_score", "depth").alias("place")
    )
    return (
        _prune_large_trees(messages, paths)
        .unionByName(positions, allowMissingColumns=True)
        .repartition("tree_id")
        .withColumn(
            "places",
            collect_list("place").over(Window.partitionBy("tree_id", "message_id")),
        )
        .filter("place IS NULL")
        .select("tree_id", "role", "text", inline("places"))
    )


def format_paths(
    paths: DataFrame,
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Format each path as a conversation with `tree_id`, `branch`, `path_score`, `formatted` and `loss_spans`.

    `messages` has `tree_id`, `message_id`, `role` and `text`; a null role or text is treated as empty. Rows that
    share a message id all become turns, ordered by role and text. The spans `(start, length)` use 0-based code point
    offsets and cover exactly the texts of `loss_role`. A conversation is a single value, so it must fit in a task;
    a whole tree does not have to.
    """
    content_cols = text_or_empty("role").alias("role"), text_or_empty().alias("text")
    turns = _attach_messages_to_paths(
        paths, messages.select("tree_id", "message_id", *content_cols)
    )
    path_window = Window.partitionBy("tree_id", "branch").orderBy(
        "depth", "role", "text"
    )
    turn_length = length("header") + length("body") + len(template.turn_end)
    turns = turns.withColumns(
        {"header": template.header(col("role")), "body": template.escape(col("text"))}
    )
    turns = turns.withColumn(
        "end",
        F.sum(turn_length).over(path_window.rowsBetween(Window.unboundedPreceding, 0)),
    )

    formatted_turn = struct(
        "end", concat("header", "body", lit(template.turn_end)).alias("turn")
    )
    body_length = length("body").cast("long")
    span = struct(
        (col("end") - len(template.turn_end) - body_length).alias("start"),
        body_length.alias("length"),
    )
    return turns.groupBy("tree_id", "branch").agg(
        F.max("path_score").alias("path_score"),
        array_join(sort_array(collect_list(formatted_turn)).turn, "").alias(
            "formatted"
        ),
        sort_array(collect_list(when(col("role") == loss_role, span))).alias(
            "loss_spans"
        ),
    )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Run `select_best_paths` and `format_paths` on a single table that holds both the edges and the texts."""
    return format_paths(select_best_paths(messages, branches), messages, template)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format a flat log `(conv_id, turn, role, text)` as single-branch trees, using `conv_id` as the `tree_id`."""
    messages = turns.select(
        col("conv_id").alias("tree_id"), col("turn").alias("message_id"), "role", "text"
    )
    return format_paths(
        select_best_paths(build_turn_edges(messages)), messages, template
    )


def audit_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return counts and digests for reconciliation with the source.

    `turns_sha256` covers each turn's role and text, each followed by a line feed; `loss_chars` and `loss_sha256`
    cover the original text under the loss mask.
    """
    parsed = conversations.withColumns(
        {
            "turns": template.read_turns(col("formatted")),
            "masked": template.read_masked(col("formatted"), col("loss_spans")),
        }
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "branch",
    )
