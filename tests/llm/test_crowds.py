"""Test that dense clusters of near-duplicate vectors are linked exactly without quadratic cost."""

import numpy as np

from tests.llm.corpus import create_df
from tests.support import collect_sorted_rows
from wagemill.llm import embeddings
from wagemill.llm.arrays import spanning_edges
from wagemill.llm.crowds import NO_CLIQUE, Cliques
from wagemill.llm.quantisation import normalize_rows


def crowd(
    rng: np.random.Generator, centre: np.ndarray, size: int, spread: float
) -> np.ndarray:
    """Generate a cluster of vectors within about `spread` radians of the unit vector `centre`."""
    return centre + rng.uniform(0, spread, (size, 1)) * normalize_rows(
        rng.normal(size=(size, len(centre)))
    )


def test_all_clique_member_pairs_meet_similarity_threshold():
    angles = np.linspace(-0.3, 0.3, 2001)
    arc = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    cliques = Cliques.find(arc[950:1051], 0.98, min_members=4)
    members = arc[cliques.of(arc) == 0]
    assert 0.98 <= (members @ members.T).min() < 0.9802
    assert cliques.of(np.eye(3)).tolist() == [NO_CLIQUE] * 3
    assert Cliques.find(np.eye(2), 0.98, min_members=2).of(arc[:1]).tolist() == [
        NO_CLIQUE
    ]


def test_clusters_with_outliers_duplicates_and_two_labels_match_brute_force(spark):
    rng, axes = np.random.default_rng(3), np.eye(16)
    nearby_centre = np.cos(0.25) * axes[0] + np.sin(0.25) * axes[1]
    clusters = [
        crowd(rng, axes[0], 500, 0.05),
        crowd(rng, axes[0], 80, 0.3),
        crowd(rng, nearby_centre, 150, 0.08),
    ]
    vectors = np.vstack(
        [*clusters, clusters[0][:40], rng.normal(size=(100, 16))]
    ).astype(np.float32)
    ids = np.arange(len(vectors))
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    embeddings_df = create_df(
        spark, list(zip(ids.tolist(), vectors.tolist(), labels.tolist())), "embeddings"
    )
    result_df = embeddings.near_duplicate_vectors(
        embeddings_df, recall=1, sample_rows=400, block_rows=32
    )
    _, n_links, components = np.array(
        collect_sorted_rows(result_df, "vec_id", "n_links", "component_id")
    ).T

    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    non_roots, roots = spanning_edges(*np.nonzero(adjacency))
    ids[non_roots] = roots
    assert n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert components.tolist() == ids.tolist()


def test_clique_members_are_compared_only_with_non_members_in_same_bucket(spark):
    clique_expr = f"if(id < 5, {NO_CLIQUE}, 0) AS clique"
    buckets_expr = "array(1L, if(id < 5, -id, 2L)) AS buckets"
    bucketed_df = spark.range(3005).selectExpr(
        "id AS node", "array(1.0) AS vector", clique_expr, buckets_expr
    )
    tiles_df = embeddings._assign_tiles(bucketed_df, block_rows=100)
    assert collect_sorted_rows(tiles_df.groupBy("bucket").count()) == [
        (1, 3000 + 5 * 31)
    ]
