"""Detect hot buckets and dense near-duplicate clusters from a sample, to avoid task skew and pairwise comparisons."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, explode, xxhash64

from wagemill.llm.quantisation import normalize_rows

NO_CLIQUE = -1
_SAMPLE_STEP = 32
_MAX_HOT_BUCKETS = 2**16
_ROWS_PER_BATCH = 256
# Safety margin, well above the rounding error of a double-precision cosine similarity.
_MARGIN = 1e-9


def find_hot_buckets(nodes: DataFrame, min_size: int, *agg_exprs: Column) -> DataFrame:
    """Return each `bucket` whose size `estimate` exceeds `min_size`, with `agg_exprs` computed over its sampled nodes.

    `nodes` must have `node` and `buckets` columns. Only the largest buckets are returned, to bound the broadcast size.
    """
    sample = nodes.filter(xxhash64("node") % _SAMPLE_STEP == 0).select(
        "node", explode("buckets").alias("bucket")
    )
    bucket_sizes = sample.groupBy("bucket").agg(
        (count("*") * _SAMPLE_STEP).alias("estimate"), *agg_exprs
    )
    hot_buckets = bucket_sizes.filter(col("estimate") > min_size)
    return broadcast(
        hot_buckets.orderBy(desc("estimate"), "bucket").limit(_MAX_HOT_BUCKETS)
    )


@dataclass(frozen=True)
class Cliques:
    """Dense clusters of vectors whose members are known to be mutual near duplicates without pairwise comparison.

    A clique contains the vectors whose cosine similarity to its centroid is at least `reach`, the cosine of half the
    threshold angle. By the triangle inequality, any two members are within the full threshold angle.
    """

    centres: np.ndarray
    reach: float

    @classmethod
    def find(cls, sample: np.ndarray, min_cosine: float, min_members: int) -> "Cliques":
        """Greedily create a clique for each cluster with at least `min_members` sampled vectors, densest first."""
        normed = normalize_rows(sample)
        starts = range(0, len(normed), _ROWS_PER_BATCH)
        adjacency = np.vstack(
            [
                normed[start : start + _ROWS_PER_BATCH] @ normed.T >= min_cosine
                for start in starts
            ]
        )
        unassigned = np.ones(len(normed), bool)
        centroids = []
        for i in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            in_cluster = adjacency[i] & unassigned
            if in_cluster.sum() >= min_members:
                centroids.append(normed[in_cluster].mean(axis=0))
                unassigned &= ~in_cluster
        return cls(
            normalize_rows(np.reshape(centroids, (-1, normed.shape[1]))),
            math.sqrt((1 + min_cosine) / 2) + _MARGIN,
        )

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the clique index of each unit vector, or `NO_CLIQUE`."""
        if not len(self.centres) or unit_vectors.shape[1] != self.centres.shape[1]:
            return np.full(len(unit_vectors), NO_CLIQUE)
        cosines = unit_vectors @ self.centres.T
        return np.where(
            cosines.max(axis=1) >= self.reach, cosines.argmax(axis=1), NO_CLIQUE
        )
