"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from stayscope.operators.joins import lookup_join
from stayscope.sources.storage import delete_staged, is_broadcastable, stage


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("lower"), "moved"
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, map each non-root `node` to its `root`, the smallest node in its component.

    A node's parent is the smallest of its lower-valued neighbours. Each iteration redirects the parent edge to the
    grandparent (pointer jumping) and replaces every other edge with one between its endpoints' parents. This
    preserves the components, never adds an edge and halves long paths, until only star graphs remain. Each
    iteration's output is staged, then deleted once the next is written.
    """
    edges = _orient_edges(input_edges.withColumn("moved", lit(True)))
    stale_dfs = ()
    while True:
        edges = stage(
            edges.groupBy("node", "lower").agg(F.max("moved").alias("moved")), "links"
        )
        delete_staged(*stale_dfs)
        if edges.filter("moved").isEmpty():
            return edges.select("node", col("lower").alias("root"))
        parents = stage(
            edges.groupBy("node").agg(F.min("lower").alias("parent")), "parents"
        )
        stale_dfs = edges, parents
        # Many edges point to the centre of a large star, so `lower` is the skewed join key.
        lower_joined = lookup_join(
            edges,
            parents.toDF("lower", "beyond"),
            "lower",
            is_broadcastable(parents),
            "left",
        )
        edges_with_parents = lower_joined.join(parents, "node")
        is_parent_edge = col("lower") == col("parent")
        edges = _orient_edges(
            edges_with_parents.select(
                when(is_parent_edge, col("node")).otherwise(col("parent")).alias("a"),
                coalesce("beyond", "lower").alias("b"),
                (~is_parent_edge | col("beyond").isNotNull()).alias("moved"),
            )
        )
