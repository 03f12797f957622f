"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.corpus import create_df, reference_components, with_extra_columns
from tests.support import collect_sorted_rows
from wagemill.llm.embeddings import near_duplicate_vectors
from wagemill.llm.quantisation import fit_index, learn_rotation, normalize_rows
from wagemill.llm.queries import embedding_dedup


def make_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1)[:, None]
    )


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.linspace(2, 0.2, 16)
    initial_rotation, learned_rotation = (
        learn_rotation(points, np.random.default_rng(1), iterations)
        for iterations in (0, 25)
    )

    def compute_error(rotation: np.ndarray) -> float:
        return ((np.sign(points @ rotation) - points @ rotation) ** 2).sum()

    assert np.allclose(learned_rotation @ learned_rotation.T, np.eye(16))
    assert (
        compute_error(learned_rotation)
        < compute_error(initial_rotation)
        < compute_error(np.eye(16))
    )
    assert np.abs((points @ learned_rotation > 0).mean(axis=0) - 0.5).max() < 0.05


@pytest.mark.parametrize("dimension, offset", [(64, 0), (64, 2), (300, 0), (4, 0)])
def test_pairs_at_threshold_collide_in_at_least_one_hash_table(dimension, offset):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.normal(size=(3000, dimension)) + offset)
    index = fit_index(unit_vectors[:1000], len(unit_vectors), 0.98, 0.999)
    keys = index.segments(unit_vectors[1000:])
    neighbour_keys = index.segments(
        make_vectors_at_cosine(rng, unit_vectors[1000:], 0.98)
    )
    assert (keys == neighbour_keys).any(axis=1).mean() >= 0.99
    if dimension > 4 and not offset:
        assert (keys == keys[::-1]).any(axis=1).mean() < 0.01


def test_links_match_brute_force(spark):
    """Cover pairs just above and below the threshold, a cluster that needs tiling, and many copies of one member."""
    rng = np.random.default_rng(3)
    unit_vectors = normalize_rows(rng.normal(size=(300, 32)))
    cluster = make_vectors_at_cosine(rng, np.tile(unit_vectors[0], (150, 1)), 0.993)
    boundary_vectors = [
        make_vectors_at_cosine(rng, unit_vectors[:100], 0.9801) * 7,
        make_vectors_at_cosine(rng, unit_vectors[100:200], 0.9799),
    ]
    vectors = np.vstack(
        [unit_vectors, *boundary_vectors, cluster, np.tile(cluster[0], (60, 1))]
    ).astype(np.float32)
    labels = (np.arange(len(vectors)) % 7 == 6).astype(int)
    ids = rng.permutation(len(vectors))
    embeddings_df = create_df(
        spark, zip(ids.tolist(), vectors.tolist(), labels.tolist()), "embeddings"
    )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            near_duplicate_vectors(embeddings_df, recall=1, block_rows=30)
        )
    }

    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    assert actual == {
        vec_id: (n_links, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1))
    }


def test_cosine_threshold_is_inclusive(spark):
    embeddings_df = create_df(
        spark, [(1, [1, 0, 0, 0], 0), (2, [49, 7, 7, 1], 1)], "embeddings"
    )
    assert collect_sorted_rows(
        near_duplicate_vectors(embeddings_df, label_col=None)
    ) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_edge_case_vectors_stay_unlinked_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    unlinked_rows = [
        *((vector, 1) for vector in invalid_vectors * 2),
        ([1, 2], None),
        ([1, 2], None),
        ([1, 2], 2),
        ([1, 2, 0], 1),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(unlinked_rows, 10)] + [
        (None, [1, 2], 1)
    ]
    rows += [
        (1, [1, 2], 1),
        (1, [1, 2], 1),
        (2, [1e38, 2e38], 1),
        (3, [1e-40, 2e-40], 1),
        (4, [5], 1),
        (5, [6], 1),
    ]
    actual = collect_sorted_rows(
        near_duplicate_vectors(
            with_extra_columns(
                create_df(spark, rows, "embeddings"), "node", "vector", "kept"
            )
        )
    )
    expected_linked = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    assert actual == [
        (None, 0, None, True),
        *expected_linked,
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(unlinked_rows))),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(create_df(spark, [], "embeddings")).collect() == []


def test_report_has_one_row_per_vector(spark, tiny_dir):
    report_df = embedding_dedup(spark, tiny_dir)
    assert (
        report_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert collect_sorted_rows(report_df, "vec_id") == collect_sorted_rows(
        spark.read.parquet(f"{tiny_dir}/embeddings.parquet"), "vec_id"
    )
