"""Group verified near-duplicate pairs into connected components."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, pmod, xxhash64

from wagemill.llm.arrays import spanning_edges
from wagemill.llm.tasks import map_groups, num_partitions_for
from wagemill.operators.components import connected_components
from wagemill.operators.frames import checkpoint, checkpoint_and_measure

EDGE_SCHEMA = "a bigint, b bigint"
EDGES_PER_TASK = 500_000


def _reduce_edges(links: pa.Table) -> tuple:
    return spanning_edges(links["a"].to_numpy(), links["b"].to_numpy())


def lowest_reachable(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `component`, the lowest id reachable over undirected edges (`a`, `b`).

    The lowest node of each component is omitted. Edges are counted and hash-partitioned into groups of about
    `edges_per_task`, and each group is reduced to a spanning forest. Multiple forests are merged by distributed
    contraction.
    """
    links, stats = checkpoint_and_measure(
        links.filter("a != b"), count("*").alias("links")
    )
    num_partitions = num_partitions_for(stats["links"], edges_per_task)
    forests = map_groups(
        links.withColumn("lot", pmod(xxhash64("a", "b"), lit(num_partitions))),
        ["lot"],
        EDGE_SCHEMA,
        _reduce_edges,
    )
    if num_partitions == 1:
        return checkpoint(forests.toDF("node", "component"))
    return checkpoint(
        connected_components(forests)
        .filter("node != component")
        .select("node", "component")
    )
