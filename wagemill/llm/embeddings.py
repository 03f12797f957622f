"""Near-duplicate vector detection: Hamming-table retrieval over learned codes, then exact cosine reranking.

Identical vectors are deduplicated first. The tables hold only ids, and vectors are joined back only for buckets with
candidate pairs. Hot buckets are split into tiles, each returning link counts and a spanning forest instead of all
matching pairs. Members of a large, dense cluster are known to be linked, so they are compared only with non-members.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from wagemill.llm import arrays, tasks
from wagemill.llm.crowds import NO_CLIQUE, Cliques, find_hot_buckets
from wagemill.llm.links import lowest_reachable
from wagemill.llm.quantisation import HammingIndex, fit_index, normalize_rows
from wagemill.operators.frames import checkpoint, checkpoint_and_measure
from wagemill.operators.skew import salted_left_join, with_group_figures

MIN_COSINE = 0.98
RECALL = 0.999
SAMPLE_ROWS = 4096
BLOCK_ROWS = 1024
_VALUES_PER_BATCH = 2**21
_MIN_SAMPLED_MEMBERS = 4

_TILE_KEYS = ("space", "table", "bucket", "row", "col")
_ENCODED_SCHEMA = "node bigint, vec_id bigint, copies bigint, space bigint, vector {}, clique int, buckets array<bigint>"
_MATCH_SCHEMA = "node bigint, links bigint, a bigint, b bigint"


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def _sample_vectors(deduped: DataFrame, sample_rows: int) -> np.ndarray:
    """Sample the `sample_rows` vectors with the lowest digests, keeping those of the most common dimension.

    Returns a placeholder matrix if the input is empty.
    """
    sample = (
        deduped.orderBy("digest")
        .limit(sample_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    if not len(sample):
        return np.ones((1, 1))
    dimensions = pc.list_value_length(sample)
    return _to_matrix(
        sample.filter(pc.equal(dimensions, pc.mode(dimensions)[0]["mode"]))
    )


def _encode(
    index: HammingIndex, cliques: Cliques, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Assign each vector its clique and one bucket per hash table. Buckets never mix labels or dimensions."""
    n_dot_products = index.planes.shape[1] + len(cliques.centres)
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in np.unique(dimensions).tolist():
            group = batch.filter(dimensions == dimension).select(
                ["node", "vec_id", "copies", "space", "vector"]
            )
            for row_slice in arrays.slices_by_size(
                np.full(len(group), dimension + n_dot_products), _VALUES_PER_BATCH
            ):
                chunk = group[row_slice]
                unit_vectors = normalize_rows(_to_matrix(chunk["vector"]))
                key_offsets = arrays.mix64(
                    chunk["space"].to_numpy()[:, None] + np.arange(index.tables)
                ).view(np.int64)
                keys = key_offsets + index.segments(unit_vectors)
                buckets = pa.ListArray.from_arrays(
                    np.arange(len(chunk) + 1) * index.tables, keys.ravel()
                )
                yield *chunk.columns, cliques.of(unit_vectors), buckets


def _find_candidate_buckets(encoded: DataFrame, skew_threshold: int) -> DataFrame:
    """Return a row for each `node` and `bucket` in which the node has at least one candidate to compare with.

    In a hot bucket (more than about `skew_threshold` rows), `main` is the largest clique and `mains` is its size.
    `strays` counts a bucket's remaining members. Hot buckets are counted by partial aggregation, so their rows are
    never shuffled to a single task.
    """
    exploded_buckets = posexplode("buckets").alias("table", "bucket")
    entries = encoded.select(
        "node", F.size("vector").alias("dimension"), "clique", exploded_buckets
    )
    sizes = (
        entries.join(find_hot_buckets(encoded, skew_threshold), "bucket", "semi")
        .groupBy("bucket", "clique")
        .count()
    )
    largest = F.max(when(F.col("clique") != NO_CLIQUE, struct("count", "clique")))
    stats = struct(
        F.sum("count").alias("size"),
        largest["clique"].alias("main"),
        largest["count"].alias("mains"),
    )
    entries = entries.join(
        broadcast(sizes.groupBy("bucket").agg(stats.alias("crowd"))), "bucket", "left"
    )

    window = Window.partitionBy("bucket", when(isnotnull("crowd"), F.col("node")))
    size = coalesce("crowd.size", count("*").over(window))
    main_size = coalesce("crowd.mains", lit(0))
    with_counts = entries.withColumns(
        {"main": F.col("crowd.main"), "mains": main_size, "strays": size - main_size}
    )
    return with_counts.filter("strays > 0 AND strays + mains > 1").drop("crowd")


def _assign_tiles(encoded: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each `node` to its tiles. A tile is a pair of blocks in one bucket, not both from the main clique."""
    is_main = F.col("clique").eqNullSafe(F.col("main"))
    salt = xxhash64("node")
    n_other, n_main = (
        ceil(F.col(count_col) / block_rows) for count_col in ("strays", "mains")
    )
    block = (
        when(is_main, n_other + pmod(salt, n_main))
        .otherwise(pmod(salt, n_other))
        .alias("own")
    )
    peer = explode(
        sequence(lit(0), when(is_main, n_other).otherwise(n_other + n_main) - 1)
    ).alias("other")
    tiles = _find_candidate_buckets(encoded, 2 * block_rows).select(
        "node", "dimension", "table", "bucket", block, peer
    )
    return tiles.withColumns(
        {"row": least("own", "other"), "col": greatest("own", "other")}
    ).drop("other")


def _build_clique_edges(encoded: DataFrame) -> DataFrame:
    """Build intra-clique matches in `_rerank`'s output format. Each member links to all others with the same label."""
    members = encoded.filter(F.col("clique") != NO_CLIQUE).selectExpr(
        "space", "clique", "node", "copies", "vec_id AS a"
    )
    members = with_group_figures(
        members,
        ["space", "clique"],
        spread_by="node",
        size=F.sum("copies"),
        b=F.min("a"),
    )
    return members.selectExpr("node", "size - copies AS links", "a", "b")


def _to_scaled_doubles(
    vectors: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened values, offsets and norms. Vectors are scaled by powers of two, preserving cosines exactly."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    lengths = pc.list_value_length(vectors).to_numpy()
    bounds = arrays.offsets(lengths)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), bounds[:-1]))
    values = np.ldexp(values, -np.repeat(exponents, lengths))
    return values, bounds, np.sqrt(np.add.reduceat(values**2, bounds[:-1]))


def _rerank(min_cosine: float, lot: pa.Table) -> tuple:
    """Verify the candidate pairs in a batch of tiles using exact cosine similarity.

    Returns each matched vector's `node`, link count, id and the lowest id reachable within the batch. A pair that
    collides in several hash tables is counted only in the first, and pairs within a clique are skipped.
    """
    lot = lot.sort_by([(name, "ascending") for name in (*_TILE_KEYS, "own")])
    ids, copies, clique = (
        lot[name].to_numpy() for name in ("vec_id", "copies", "clique")
    )
    block, row, col, table = (
        lot[name].to_numpy() for name in ("own", "row", "col", "table")
    )
    (values, value_bounds, norms), buckets = _to_scaled_doubles(
        lot["vector"]
    ), _to_matrix(lot["buckets"])
    link_counts = np.zeros(len(lot), np.int64)
    edges = [np.empty((2, 0), np.int64)]

    bounds = arrays.run_bounds(*(lot[name].to_numpy() for name in _TILE_KEYS)).tolist()
    for start, end in zip(bounds, bounds[1:]):
        tile = values[value_bounds[start] : value_bounds[end]].reshape(end - start, -1)
        tile_norms = norms[start:end]
        split = np.searchsorted(block[start:end], col[start])
        left = slice(None if row[start] == col[start] else split)
        right = slice(split, None)
        cosines = (
            tile[left] @ tile[right].T / np.outer(tile_norms[left], tile_norms[right])
        )
        left_idx, right_idx = np.nonzero(cosines >= min_cosine)
        pairs = np.stack([start + left_idx, start + split + right_idx])[
            :, left_idx < split + right_idx
        ]
        pairs = pairs[
            :, (clique[pairs[0]] != clique[pairs[1]]) | (clique[pairs[0]] == NO_CLIQUE)
        ]
        for prev_buckets in buckets.T[: table[start]]:
            if not pairs.size:
                break
            pairs = pairs[:, prev_buckets[pairs[0]] != prev_buckets[pairs[1]]]
        if pairs.size:
            np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
            edges.append(
                np.stack(arrays.spanning_edges(*pairs))
                if pairs.shape[1] > len(tile)
                else pairs
            )

    matched = np.flatnonzero(link_counts)
    children, roots = arrays.spanning_edges(*ids[np.hstack(edges)])
    child_idx = arrays.find_sorted_indices(ids[matched], children)
    component_ids = ids[matched]
    component_ids[child_idx >= 0] = roots[child_idx[child_idx >= 0]]
    return lot["node"].take(matched), link_counts[matched], ids[matched], component_ids


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` (the lowest id in its connected component) and `kept` flag.

    Two rows with the same label and dimension are linked if their double-precision cosine similarity is at least
    `min_cosine`. Pairs below the threshold are never linked. Pairs exactly at it are found with probability `recall`,
    and more similar pairs with higher probability. Hash codes and clique centroids are fitted on at most `sample_rows`
    vectors, but every vector is indexed. Without a `label_col`, rows are compared regardless of label.

    A row has no links and is kept if its id or label is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows link to each other, and rows with the same id belong to the same
    component. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    label = tasks.column(label_col) if label_col else lit(0)
    df = vectors.select(
        tasks.column(id_col).cast("bigint"), label, tasks.column(vector_col)
    )
    df = df.toDF("vec_id", "label", "vector")
    is_valid_vector = forall("vector", lambda x: F.abs(x) < math.inf) & exists(
        "vector", lambda x: x != 0
    )
    is_valid = coalesce(
        isnotnull("vec_id") & isnotnull("label") & is_valid_vector, lit(False)
    )
    digest = struct(
        *(
            xxhash64(lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    valid_df = df.filter(is_valid).withColumns(
        {"digest": digest, "space": xxhash64("label", F.size("vector"))}
    )

    agg_exprs = [F.min("vec_id"), count("*"), first("space"), first("vector")]
    deduped = (
        valid_df.groupBy("digest")
        .agg(*agg_exprs)
        .toDF("digest", "vec_id", "copies", "space", "vector")
    )
    deduped = deduped.withColumn("node", monotonically_increasing_id())
    deduped, stats = checkpoint_and_measure(deduped, count("*").alias("rows"))
    sample = _sample_vectors(deduped, sample_rows)
    index = fit_index(sample, stats["rows"], min_cosine, recall)
    samples_per_block = block_rows * len(sample) // max(stats["rows"], 1)
    cliques = Cliques.find(
        sample, min_cosine, max(samples_per_block, _MIN_SAMPLED_MEMBERS)
    )
    schema = _ENCODED_SCHEMA.format(dict(deduped.dtypes)["vector"])
    encoded = checkpoint(
        tasks.map_batches(
            deduped.drop("digest"), schema, partial(_encode, index, cliques)
        )
    )

    total_values = F.sum(F.col("dimension") + index.tables).alias("values")
    tiles, stats = checkpoint_and_measure(
        _assign_tiles(encoded, block_rows), total_values
    )
    batch_id = pmod(
        xxhash64("bucket", "row", "col"),
        lit(tasks.num_partitions_for(stats["values"], _VALUES_PER_BATCH)),
    )
    candidates = tiles.join(encoded, "node").withColumn("lot", batch_id)
    reranked = tasks.map_groups(
        candidates, ["lot"], _MATCH_SCHEMA, partial(_rerank, min_cosine)
    )
    matches = checkpoint(
        reranked.union(_build_clique_edges(encoded))
        if len(cliques.centres)
        else reranked
    )

    link_counts = deduped.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    link_counts = link_counts.selectExpr(
        "digest", "vec_id AS b", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    members = checkpoint(
        df.select(F.col("vec_id").alias("a"), when(is_valid, digest).alias("digest"))
    )
    members = checkpoint(
        salted_left_join(members, link_counts, ["digest"], spread_by="a")
    )
    components = lowest_reachable(
        matches.select("a", "b").union(members.select("a", "b"))
    )
    all_nodes = members.selectExpr("a AS node", "coalesce(n_links, 0) AS n_links")
    return all_nodes.join(components, "node", "left").selectExpr(
        "node AS vec_id",
        "n_links",
        "coalesce(component, node) AS component_id",
        "component IS NULL AS kept",
    )
