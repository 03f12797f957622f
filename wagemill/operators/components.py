"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wagemill.operators.frames import checkpoint, checkpoint_and_measure
from wagemill.operators.skew import salted_left_join, salt, with_group_figures


def _simplify_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops, deduplicate edges regardless of direction and add a salt. Return the edges and their count."""
    pairs = (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    pairs, metrics = checkpoint_and_measure(
        pairs.withColumn("_salt", salt("a", "b")), count("*").alias("edges")
    )
    return pairs, metrics["edges"]


def _choose_parents(edges: DataFrame, level: int) -> DataFrame:
    """Assign each node a `parent`: the minimum of the node and its neighbors under this level's ordering."""

    def build_sort_key(node_col: str) -> Column:
        # Edges usually point to a group's lowest id, so the first level orders by id instead of by hash.
        priority = xxhash64(node_col, lit(level)) if level else col(node_col)
        return struct(priority.alias("place"), col(node_col).alias("id"))

    neighbors = edges.select(expr("stack(2, a, b, b, a) AS (node, other)"), "_salt")
    parent = least(F.min(build_sort_key("other")), build_sort_key("node"))["id"]
    return checkpoint(
        neighbors.groupBy("node").agg(
            parent.alias("parent"), collect_set("_salt").alias("salts")
        )
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their parents. The join is salted to avoid skew from high-degree nodes."""
    salted_parents = parents.select(
        "node", "parent", explode_outer("salts").alias("_salt")
    )
    for endpoint in "ab":
        edges = edges.join(
            salted_parents.withColumnRenamed("node", endpoint), [endpoint, "_salt"]
        )
        edges = edges.withColumn(endpoint, col("parent")).drop("parent")
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the lowest node id in it) and the component's `size`.

    Edges are given by columns `a` and `b`. Self-loops are ignored.

    Each level merges the nodes that share a parent. The ordering changes at every level, so even a long
    chain shrinks by a constant factor per iteration, and fully contracted components drop out.
    """
    edges, n_edges = _simplify_graph(edges)
    levels = []
    while n_edges or not levels:
        levels.append(_choose_parents(edges, len(levels)))
        edges, n_edges = _simplify_graph(_contract_edges(edges, levels[-1]))

    roots = levels.pop().select("node", "parent")
    for parents in reversed(levels):
        joined = salted_left_join(
            parents, roots.toDF("parent", "root"), ["parent"], spread_by="node"
        )
        roots = joined.select("node", coalesce("root", "parent").alias("parent"))
    aggregates = {"component": F.min("node"), "size": count("*")}
    return with_group_figures(
        checkpoint(roots), ["parent"], spread_by="node", **aggregates
    ).drop("parent")
