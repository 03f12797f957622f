"""Exact k-NN search over 64-bit codes using incremental multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Each code is split into m segments, with one hash table per segment. Step t probes table t mod m at radius t div m.
Any code not seen in steps 0 to t differs from the query in more than t bits, so a query can safely terminate as soon
as its k-th verified distance is at most t.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count,
    explode,
    forall,
    get,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from wagemill.llm import arrays, tasks
from wagemill.operators.frames import checkpoint, checkpoint_and_measure
from wagemill.session import get_shuffle_partitions

CODE_BITS = 64
SHARD_ROWS = 2**20
BLOCK_QUERIES = 8192
_WAVE_GROWTH = 8
_AT_ONCE = 2**18

_QUERY_COLUMNS = ["query_id", "query_code"]
_NEIGHBOR_SCHEMA = (
    "query_id bigint, query_code bigint, neighbor_id bigint, distance int"
)


def sign_code(vector: Column) -> Column:
    """Encode a vector as a 64-bit code, setting bit i if the sum of components i, i + 64, ... is positive.

    Returns null if the vector is null or empty, or contains a null or non-finite value.
    """

    def compute_bit(position: Column) -> Column:
        indices = sequence(position, size(vector) - 1, lit(CODE_BITS))
        total = aggregate(
            indices, lit(0.0), lambda acc, index: acc + get(vector, index)
        )
        return call_function("shiftleft", (total > 0).cast("bigint"), position)

    is_valid = (size(vector) > 0) & forall(
        vector, lambda value: F.abs(value) < math.inf
    )
    positions = sequence(lit(0), least(size(vector), lit(CODE_BITS)) - 1)
    code = aggregate(
        positions,
        lit(0).cast("bigint"),
        lambda acc, position: acc.bitwiseOR(compute_bit(position)),
    )
    return when(is_valid, code)


class _SegmentIndex:
    """Hash index over a shard's codes, keyed by one bit segment."""

    def __init__(self, codes: np.ndarray, shift: int, width: int):
        self._shift, self._width = shift, width
        keys = self.segment(codes)
        self.rows = np.argsort(keys, kind="stable")
        self.codes = codes[self.rows]
        self.bounds = arrays.offsets(np.bincount(keys, minlength=2**width)).astype(
            np.int32
        )
        self._weights = np.bitwise_count(np.arange(2**width, dtype=np.uint32))

    def segment(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> self._shift & (2**self._width - 1)).view(np.int64)

    def ring(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, code slots) whose segments differ in exactly `radius` bits."""
        flip_masks = np.flatnonzero(self._weights == radius)
        for batch in arrays.slices_by_size(
            np.full(len(queries), len(flip_masks)), _AT_ONCE
        ):
            probes = (self.segment(queries[batch])[:, None] ^ flip_masks).ravel()
            starts = self.bounds[probes]
            sizes = self.bounds[probes + 1] - starts
            hits = np.flatnonzero(sizes)
            for chunk in arrays.slices_by_size(sizes[hits], _AT_ONCE):
                hit_idx = hits[chunk]
                yield np.repeat(
                    batch.start + hit_idx // len(flip_masks), sizes[hit_idx]
                ), arrays.concat_ranges(starts[hit_idx], sizes[hit_idx])


def search(
    codes: np.ndarray, queries: np.ndarray, k: int, max_distances: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find each query's `k` nearest codes within its maximum distance, breaking ties by lowest row index.

    Returns arrays of query indices, row indices and distances.
    """
    num_segments = math.ceil(CODE_BITS / min(max(math.log2(len(codes) + 1) + 2, 4), 22))
    bounds = [CODE_BITS * i // num_segments for i in range(num_segments + 1)]
    tables = [
        _SegmentIndex(codes, start, end - start)
        for start, end in zip(bounds, bounds[1:])
    ]
    max_distances = max_distances.copy()
    top_k = np.empty((3, 0), np.int64)

    for step in range(CODE_BITS + 1):
        active_idx = np.flatnonzero(max_distances >= step)
        if not len(active_idx):
            break
        table = tables[step % num_segments]
        for query_idx, slots in table.ring(queries[active_idx], step // num_segments):
            query_idx = active_idx[query_idx]
            diff_bits = table.codes[slots] ^ queries[query_idx]
            matches = np.flatnonzero(
                np.bitwise_count(diff_bits) <= max_distances[query_idx]
            )
            for i, other_table in enumerate(tables):
                seen_at_step = (
                    np.bitwise_count(other_table.segment(diff_bits[matches])).astype(
                        np.int64
                    )
                    * num_segments
                    + i
                )
                matches = matches[seen_at_step >= step]
            if len(matches):
                candidates = np.stack(
                    [
                        query_idx[matches],
                        table.rows[slots[matches]],
                        np.bitwise_count(diff_bits[matches]),
                    ]
                )
                top_k = _merge_top_k(top_k, candidates, k, max_distances)
    return tuple(top_k)


def _merge_top_k(
    top_k: np.ndarray, candidates: np.ndarray, k: int, max_distances: np.ndarray
) -> np.ndarray:
    """Merge `candidates` into the running `top_k`. Both must be sorted by query.

    Tightens `max_distances` in place for each query that has `k` results.
    """
    start, end = np.searchsorted(top_k[0], [candidates[0, 0], candidates[0, -1] + 1])
    merged = np.hstack([top_k[:, start:end], candidates])
    merged = merged[:, np.lexsort(merged[[1, 2, 0]])]
    rank = arrays.concat_ranges(1, np.diff(arrays.run_bounds(merged[0])))
    max_distances[merged[0, rank == k]] = merged[2, rank == k]
    return np.hstack([top_k[:, :start], merged[:, rank <= k], top_k[:, end:]])


def _search_tile(k: int, items: pa.Table, queries: pa.Table) -> tuple:
    items = items.sort_by("id")
    codes, query_codes = (
        values.to_numpy().view(np.uint64)
        for values in (items["code"], queries["query_code"])
    )
    query_idx, item_idx, distances = search(
        codes, query_codes, k, queries["bound"].to_numpy()
    )
    return (
        *queries.select(_QUERY_COLUMNS).take(query_idx).columns,
        items["id"].take(item_idx),
        distances,
    )


def nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    code_col: str = "code",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Find the exact `k` nearest items for each query by Hamming distance.

    Returns `query_id`, `rank`, `neighbor_id` and `distance`. Each block of queries is searched against shards of
    `shard_rows` items. Shards are processed in waves that grow eightfold, and each wave uses the k-th distance from
    earlier waves as an upper bound.

    Ties are broken by lowest id, so only the `k` lowest ids per code need to be indexed. A query that is also an item
    matches itself. Rows with a null id or code are dropped, rows are deduplicated, and an id with several codes counts
    once per code. Other columns are ignored. With fewer than `k` items, fewer neighbours are returned, and empty input
    gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_id_and_code(df: DataFrame, *names: str) -> DataFrame:
        return (
            df.select(
                *(tasks.column(name).cast("bigint") for name in (id_col, code_col))
            )
            .toDF(*names)
            .dropna()
        )

    def hash_partition(df: DataFrame, num_partitions: int) -> Column:
        return pmod(xxhash64(*df.columns[:2]), lit(num_partitions)).cast("int")

    def explode_range(start: int, end: int) -> Column:
        return explode(sequence(lit(start), lit(end - 1)))

    row_num = row_number().over(Window.partitionBy("code").orderBy("id"))
    items = (
        select_id_and_code(items, "id", "code")
        .distinct()
        .withColumn("place", row_num)
        .filter(col("place") <= k)
        .drop("place")
    )
    items, item_stats = checkpoint_and_measure(items, count("*").alias("rows"))
    queries, query_stats = checkpoint_and_measure(
        select_id_and_code(queries, *_QUERY_COLUMNS).distinct(),
        count("*").alias("rows"),
    )
    num_shards = tasks.num_partitions_for(item_stats["rows"], shard_rows)
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    rank = row_number().over(
        Window.partitionBy(*_QUERY_COLUMNS).orderBy("distance", "neighbor_id")
    )

    top_k = None
    bounded_queries = queries.withColumn("bound", lit(CODE_BITS))
    shards_searched = 0
    while True:
        end = min(num_shards, max(1, shards_searched * _WAVE_GROWTH))
        num_blocks = max(
            tasks.num_partitions_for(query_stats["rows"], BLOCK_QUERIES),
            parallelism // (end - shards_searched),
        )
        wave_items = items.withColumn(
            "shard", hash_partition(items, num_shards)
        ).filter(col("shard").between(shards_searched, end - 1))
        tile_keys = ["shard", "block"]
        inputs = [
            wave_items.withColumn("block", explode_range(0, num_blocks)),
            bounded_queries.withColumn(
                "block", hash_partition(queries, num_blocks)
            ).withColumn("shard", explode_range(shards_searched, end)),
        ]
        inputs = [
            df.repartition(get_shuffle_partitions(items.sparkSession), *tile_keys)
            for df in inputs
        ]
        candidates = tasks.map_cogroups(
            *inputs, tile_keys, _NEIGHBOR_SCHEMA, partial(_search_tile, k)
        )
        candidates = (
            candidates.union(top_k.drop("rank")) if shards_searched else candidates
        )
        top_k = candidates.withColumn("rank", rank).filter(col("rank") <= k)
        shards_searched = end
        if shards_searched == num_shards:
            return top_k.select("query_id", "rank", "neighbor_id", "distance")
        top_k = checkpoint(top_k)
        kth_distances = top_k.filter(col("rank") == k).select(
            *_QUERY_COLUMNS, col("distance").alias("bound")
        )
        bounded_queries = queries.join(kth_distances, _QUERY_COLUMNS, "left").fillna(
            {"bound": CODE_BITS}
        )
