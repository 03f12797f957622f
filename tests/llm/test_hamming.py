"""Test Hamming nearest-neighbour search against a brute-force scan."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import run_reference_sql, create_df, with_extra_columns
from tests.support import collect_sorted_rows
from wagemill.llm import hamming
from wagemill.llm.queries import hamming_neighbors

CODE_SCHEMA = "vec_id bigint, code bigint"


def generate_clustered_codes(rng: Random, count: int) -> list[int]:
    centres = [rng.getrandbits(64) for _ in range(count // 30 + 1)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(9)))
        for _ in range(count)
    ]
    return [rng.choice(centres) ^ mask for mask in flip_masks]


@pytest.mark.parametrize("count, k", [(1, 3), (7, 7), (3000, 1), (3000, 60)])
def test_shard_search_matches_brute_force(monkeypatch, count, k):
    monkeypatch.setattr(hamming, "_AT_ONCE", 5000)
    rng = Random(count)
    codes = generate_clustered_codes(rng, count)
    queries = [
        *codes[:20],
        codes[0] ^ (2**64 - 1),
        *(rng.getrandbits(64) for _ in range(20)),
    ]
    actual = hamming.search(
        np.array(codes, np.uint64),
        np.array(queries, np.uint64),
        k,
        np.full(len(queries), 64),
    )
    assert list(zip(*actual)) == [
        (query_index, row, distance)
        for query_index, query in enumerate(queries)
        for distance, row in sorted(
            ((query ^ code).bit_count(), row) for row, code in enumerate(codes)
        )[:k]
    ]


def test_search_stops_once_radius_covers_nearest_distance(monkeypatch):
    radii = []
    original_ring = hamming._SegmentIndex.ring
    monkeypatch.setattr(
        hamming._SegmentIndex,
        "ring",
        lambda *args: radii.append(args[2]) or original_ring(*args),
    )
    codes = np.random.default_rng(0).integers(2**64, size=10_000, dtype=np.uint64)
    assert hamming.search(codes, codes[:1] ^ np.uint64(0b11111), 1, np.array([64]))[
        2
    ].tolist() == [5]
    assert radii == [0, 0, 0, 0, 0, 1]


def test_multi_shard_search_is_exact_with_ties_duplicates_and_nulls(spark):
    rng = Random(5)
    codes = generate_clustered_codes(rng, 400)
    signed_codes = [code - 2**63 for code in codes + codes[:1] * 200]
    items = list(zip(rng.sample(range(-900, 900), len(signed_codes)), signed_codes))
    queries = [*items[::25], (5000, 0)]
    edge_case_rows = [items[0], items[25], (None, 0), (7000, None)]
    items_df = with_extra_columns(
        create_df(spark, items + edge_case_rows, CODE_SCHEMA), "id", "shard", "distance"
    )
    result_df = hamming.nearest_codes(
        items_df,
        create_df(spark, queries + edge_case_rows, CODE_SCHEMA),
        k=5,
        shard_rows=35,
    )

    def find_nearest(query: int) -> list[tuple]:
        return sorted(
            (((query ^ code) % 2**64).bit_count(), vec_id) for vec_id, code in items
        )[:5]

    assert collect_sorted_rows(result_df) == sorted(
        (query_id, rank, neighbour_id, distance)
        for query_id, code in queries
        for rank, (distance, neighbour_id) in enumerate(find_nearest(code), 1)
    )


def test_empty_items_or_queries_return_no_neighbours(spark):
    non_empty_df = create_df(spark, [(1, 1)], CODE_SCHEMA)
    empty_df = create_df(spark, [], CODE_SCHEMA)
    assert (
        hamming.nearest_codes(empty_df, non_empty_df).collect()
        == hamming.nearest_codes(non_empty_df, empty_df).collect()
        == []
    )


def test_sign_code_folds_long_vectors_to_64_bits_and_is_null_for_invalid_vectors(spark):
    vectors = [
        [1, -1, 0, 2],
        [1] * 64,
        [1] + [0] * 63 + [-2, 3],
        None,
        [],
        [1, None],
        [math.nan],
        [-math.inf],
    ]
    codes_df = create_df(spark, enumerate(vectors), "embeddings").select(
        "vec_id", hamming.sign_code(col("embedding"))
    )
    assert [code for _, code in collect_sorted_rows(codes_df)] == [
        0b1001,
        -1,
        0b10,
        *[None] * 5,
    ]


def test_report_matches_reference_sql(spark, sample_dir):
    assert collect_sorted_rows(
        hamming_neighbors(spark, sample_dir)
    ) == run_reference_sql("hamming_neighbors", sample_dir)
