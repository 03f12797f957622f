"""Near-duplicate detection using banded MinHash LSH and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

Documents are first deduplicated by shingle set. One id in each LSH bucket is chosen as its *leader*, and all
documents in buckets with the same leader form a *candidate group*. Every LSH candidate pair falls in some group, but
groups need only one row per member rather than per pair. They are verified in tiles of bounded size: odd sketches
prune clearly dissimilar pairs, exact Jaccard similarity checks the rest, and each tile emits only a spanning forest.

Large groups are prefiltered on sketches before any text is shuffled to their tiles. Such groups fill up with
documents that only share boilerplate, and pruning them at this stage costs just one sketch each.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from wagemill.llm import arrays, tasks
from wagemill.llm.crowds import find_hot_buckets
from wagemill.llm.links import EDGE_SCHEMA, lowest_reachable
from wagemill.llm.words import LOWERCASE_TABLE, TokenizedTexts
from wagemill.operators.frames import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_measure,
)
from wagemill.operators.skew import ROWS_PER_SALT, with_group_figures

BLOCK_DOCS = 512
BLOCK_SHINGLES = 400_000
# A sketch-only block holds this many times as many documents as a block with text.
_SKETCHES_PER_TEXT = 8
_PAIRS_PER_BATCH = 2**16
# Prune a pair if its estimated similarity is this many standard deviations below the threshold.
_DEVIATIONS = 5.5

_SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest binary, buckets array<bigint>, sketch binary"
)
_TILE_KEYS = ("leader", "row", "col")
_MEMBER_SCHEMA = "leader bigint, node bigint"


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent`. A pair with similarity s misses all bands with probability (1 - s^band_rows)^bands, which is about 3e-7
    at 0.8 with the defaults. Reduce `band_rows` when lowering the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    band_rows: int = 7
    sketch_bits: int = 1024

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows, self.sketch_bits) < 1
            or self.sketch_bits % 64
        ):
            raise ValueError("Sizes must be positive, and sketch_bits a multiple of 64")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def shingle_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in one flat array, and the count per text."""
        words = TokenizedTexts(texts, LOWERCASE_TABLE)
        width = self.shingle_words
        hashes = arrays.rolling_hash(words.hashes, width)
        for length in np.unique(
            words.counts[(words.counts > 0) & (words.counts < width)]
        ).tolist():
            short_text_starts = words.first[:-1][words.counts == length]
            hashes[short_text_starts] = arrays.rolling_hash(words.hashes, length)[
                short_text_starts
            ]
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = arrays.mix64(hashes[arrays.concat_ranges(words.first[:-1], counts)])
        bounds = arrays.offsets(counts).tolist()
        for start, end in zip(bounds, bounds[1:]):
            shingles[start:end].sort()
        text_idx = arrays.run_ids(counts)
        distinct_idx = arrays.run_bounds(shingles, text_idx)[:-1]
        return shingles[distinct_idx], np.bincount(
            text_idx[distinct_idx], minlength=len(counts)
        )

    def sign(self, texts: pa.Array) -> tuple:
        """Compute each text's shingle count, 128-bit shingle set digest, LSH buckets and odd sketch."""
        shingles, sizes = self.shingle_sets(texts)
        non_empty = sizes > 0
        starts = arrays.offsets(sizes)[:-1][non_empty]
        digests = np.zeros((len(sizes), 2), np.uint64)
        digests[non_empty] = np.stack(
            [
                np.add.reduceat(hashes, starts)
                for hashes in (shingles, arrays.mix64(shingles))
            ],
            axis=1,
        )

        salts = arrays.mix64(np.arange(self.bands * self.band_rows))
        hashes32 = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.empty((len(salts), len(starts)), np.uint32)
        permuted = np.empty_like(hashes32)
        for row, multiplier in zip(min_hashes, salts.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(sizes), len(salts)), np.uint64)
        signatures[non_empty] = arrays.mix64(min_hashes.T + salts)

        buckets = signatures.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        bit_idx = (signatures % self.sketch_bits).view(
            np.int64
        ) + self.sketch_bits * np.arange(len(sizes))[:, None]
        parity = (
            np.bincount(bit_idx.ravel(), minlength=self.sketch_bits * len(sizes)) & 1
        )
        sketches = np.packbits(parity.reshape(len(sizes), -1).astype(bool), axis=1)
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(len(sizes) + 1) * self.bands, buckets
        )
        return (
            sizes,
            list(map(bytes, digests)),
            bucket_lists,
            list(map(bytes, sketches)),
        )

    def estimate(self, differing_bits: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * differing_bits / self.sketch_bits, 1e-12)
        return np.maximum(
            1
            + self.sketch_bits
            / (4 * self.bands * self.band_rows)
            * np.log(parity_bias),
            0,
        )

    @property
    def cutoff(self) -> float:
        """Lower bound on the estimate for a pair at the threshold, allowing for sampling and bit collision noise."""
        num_hashes = self.bands * self.band_rows
        num_bits = self.sketch_bits
        similarity = self.percent / 100
        load = 8 * num_hashes * (1 - similarity) / num_bits
        sampling_var = 4 * num_hashes * similarity * (1 - similarity) * math.exp(-load)
        collision_var = num_bits / 4 * (1 - math.exp(-load) * (1 + load))
        return self.estimate(
            num_bits / 2 * (1 - math.exp(-load / 2))
            + _DEVIATIONS * math.sqrt(sampling_var + collision_var)
        )

    @cached_property
    def max_differing_bits(self) -> int:
        """Maximum Hamming distance between two sketches whose estimated similarity still meets the cutoff."""
        return (
            int(
                np.count_nonzero(
                    self.estimate(np.arange(self.sketch_bits + 1)) >= self.cutoff
                )
            )
            - 1
        )

    def screen(self, tile: pa.Table) -> list:
        """Return `leader` and `node` for the tile's documents that have a similar sketch in another `component`."""
        sketches = _to_sketch_matrix(tile)
        components = tile["component"].to_numpy()
        is_probe = tile["probes"].to_numpy()
        probe_idx = np.flatnonzero(is_probe)
        target_idx = np.flatnonzero(
            is_probe if tile["row"][0] == tile["col"][0] else ~is_probe
        )
        target_words = sketches[target_idx].T.copy()
        has_match = np.zeros(len(tile), bool)
        for batch in arrays.slices_by_size(
            np.full(len(probe_idx), len(target_idx)), _PAIRS_PER_BATCH
        ):
            batch_idx = probe_idx[batch]
            distances = np.zeros(
                (len(batch_idx), len(target_idx)), np.min_scalar_type(self.sketch_bits)
            )
            for probe_word, target_word in zip(sketches[batch_idx].T, target_words):
                distances += np.bitwise_count(probe_word[:, None] ^ target_word)
            is_match = (distances <= self.max_differing_bits) & (
                components[batch_idx, None] != components[target_idx]
            )
            has_match[batch_idx[is_match.any(axis=1)]] = has_match[
                target_idx[is_match.any(axis=0)]
            ] = True
        return tile.select(["leader", "node"]).filter(has_match).columns

    def verify(self, tile: pa.Table) -> tuple:
        """Return edges that merge the `component`s of verified near-duplicate pairs in a tile."""
        sketches = _to_sketch_matrix(tile)
        components = tile["component"].to_numpy()
        merged_components = components.copy()
        shingles, sizes = self.shingle_sets(tile["text"])
        bitsets = _build_shingle_bitsets(shingles, sizes)
        for probe in np.flatnonzero(tile["probes"].to_numpy()):
            candidates = np.flatnonzero(merged_components != merged_components[probe])
            if not len(candidates):
                break
            candidates = candidates[
                np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(axis=1)
                <= self.max_differing_bits
            ]
            intersection = np.bitwise_count(bitsets[candidates] & bitsets[probe]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                100 * intersection
                >= self.percent * (sizes[probe] + sizes[candidates] - intersection)
            ]
            if len(matches):
                merged_components[
                    np.isin(merged_components, merged_components[matches])
                ] = merged_components[probe]
        return arrays.spanning_edges(components, merged_components)


def _to_sketch_matrix(tile: pa.Table) -> np.ndarray:
    """Convert a tile's sketches to a matrix with one row of 64-bit words per document."""
    return np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )


def _build_shingle_bitsets(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitset per shingle set. Shingles unique to one set are omitted, as they cannot affect intersections."""
    _, inverse, doc_freq = np.unique(shingles, return_inverse=True, return_counts=True)
    columns = arrays.offsets(doc_freq > 1)
    is_shared = doc_freq[inverse] > 1
    width = columns[-1] // 64 + 1
    bit_idx = columns[inverse[is_shared]]
    bitsets = np.zeros(len(sizes) * width, np.uint64)
    np.add.at(
        bitsets,
        arrays.run_ids(sizes)[is_shared] * width + (bit_idx >> 6),
        np.uint64(1) << (bit_idx & 63).view(np.uint64),
    )
    return bitsets.reshape(len(sizes), width)


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return a (`leader`, `node`) row for each non-leader member of each candidate group.

    Hot buckets are detected by sampling nodes. Their leader is the lowest sampled node, which avoids shuffling the
    whole bucket to a single task.
    """
    node_buckets = signatures.select("node", explode("buckets").alias("bucket"))
    hot_buckets = find_hot_buckets(
        signatures, ROWS_PER_SALT, F.min("node").alias("appointed")
    )
    bucket_window = Window.partitionBy(
        "bucket", when(isnotnull("appointed"), col("node"))
    )
    leader = coalesce("appointed", F.min("node").over(bucket_window)).alias("leader")
    members = node_buckets.join(hot_buckets, "bucket", "left").select(leader, "node")
    return members.filter("node != leader").distinct()


def _block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of a group, each including the leader. This covers all pairs in a single-block group."""
    assignments = members.select("leader", _block(col("blocks")).alias("row"), "node")
    leaders = assignments.select(
        "leader", "row", col("leader").alias("node")
    ).distinct()
    return assignments.union(leaders).withColumns(
        {"col": col("row"), "component": col("node"), "probes": lit(True)}
    )


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare the members outside a large group's main component against all of its members.

    Pairs within the main component, which makes up most of a large near-duplicate cluster, are skipped.
    """
    component_loads = members.groupBy("leader", "component").agg(
        F.sum("load").alias("load")
    )
    layout = component_loads.groupBy("leader").agg(
        F.max(struct("load", "component"))["component"].alias("main"),
        ceil(F.max("load") / BLOCK_SHINGLES).alias("main_blocks"),
        ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias("stray_blocks"),
    )
    members = members.join(
        broadcast_if_small(layout.filter("stray_blocks > 0")), "leader"
    )

    is_non_main = col("component") != col("main")
    non_main_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    block_id = when(is_non_main, _block(non_main_blocks)).otherwise(
        non_main_blocks + _block(main_blocks)
    )
    other_block_id = explode(
        sequence(
            lit(0),
            when(is_non_main, non_main_blocks + main_blocks).otherwise(non_main_blocks)
            - 1,
        )
    )
    assignments = members.withColumn("own", block_id).withColumn(
        "other", other_block_id
    )
    tile_exprs = "leader", "least(own, other) AS row", "greatest(own, other) AS col"
    return assignments.selectExpr(
        *tile_exprs, "node", "component", "own <= other AS probes"
    )


def near_duplicate_groups(
    docs: DataFrame,
    method: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    `component_id` is the lowest id in the connected component. Text is split on ASCII whitespace, with A to Z
    lowercased, and is never truncated. Text shorter than a shingle becomes a single shingle. Rows with a null id, null
    text or no words match nothing and are kept. Rows that share an id are treated as one document, linked through any
    of its texts, and each gets an output row. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        tasks.column(id_col).cast("bigint").alias("node"),
        tasks.column(text_col).alias("text"),
    )
    texts = texts.withColumn("version", xxhash64("text"))
    signatures = checkpoint(
        tasks.add_text_derived_columns(
            texts, "text", _SIGNATURE_SCHEMA, method.sign
        ).drop("text")
    )
    valid_signatures = signatures.filter("n_shingles > 0 AND node IS NOT NULL")
    representative = F.min(
        struct("node", "version", "n_shingles", "buckets", "sketch")
    ).alias("lowest")
    unique_signatures = checkpoint(
        valid_signatures.groupBy("digest")
        .agg(representative)
        .select("digest", "lowest.*")
    )
    exact_match_edges = with_group_figures(
        valid_signatures.selectExpr("digest", "node AS a"),
        ["digest"],
        spread_by="a",
        b=F.min("a"),
    )

    candidate_groups = checkpoint(_build_candidate_groups(unique_signatures))
    candidate_ids = broadcast_if_small(
        candidate_groups.select(
            explode(array("leader", "node")).alias("node")
        ).distinct()
    )
    candidates = unique_signatures.join(candidate_ids, "node", "semi").drop(
        "digest", "buckets"
    )
    candidates = candidates.join(
        texts.join(candidate_ids, "node", "semi").distinct(), ["node", "version"]
    )
    load = greatest("n_shingles", lit(BLOCK_SHINGLES // block_docs)).alias("load")
    candidates = checkpoint(candidates.select("node", "sketch", "text", load))

    def filter_by_sketch(members: DataFrame, tiles: DataFrame) -> DataFrame:
        matches = tasks.map_groups(
            tiles.join(candidates.select("node", "sketch"), "node"),
            _TILE_KEYS,
            _MEMBER_SCHEMA,
            method.screen,
        )
        return members.join(matches, ["leader", "node"], "semi")

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        return tasks.map_groups(
            tiles.join(candidates, "node"), _TILE_KEYS, EDGE_SCHEMA, method.verify
        )

    members = candidate_groups.join(
        candidates.groupBy("node").agg(F.sum("load").alias("load")), "node"
    )
    block_counts = members.groupBy("leader").agg(
        ceil(F.sum("load") / BLOCK_SHINGLES).alias("blocks")
    )
    members = members.join(
        broadcast_if_small(block_counts.filter("blocks > 1")), "leader", "left"
    ).fillna({"blocks": 1})
    members, large_group_stats = checkpoint_and_measure(
        members, count_if(col("blocks") > 1).alias("members")
    )
    large_groups = members.filter("blocks > 1")
    intra_block_tiles = _build_intra_block_tiles(
        members.filter("blocks = 1").unionByName(
            filter_by_sketch(large_groups, _build_intra_block_tiles(large_groups))
        )
    )
    components = lowest_reachable(
        verify_tiles(intra_block_tiles).union(exact_match_edges.select("a", "b"))
    )
    if large_group_stats["members"]:
        large_groups = large_groups.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        large_groups = checkpoint(large_groups)
        sketch_members = large_groups.withColumn(
            "load",
            lit(
                tasks.num_partitions_for(
                    BLOCK_SHINGLES, block_docs * _SKETCHES_PER_TEXT
                )
            ),
        )
        cross_block_edges = verify_tiles(
            _build_cross_block_tiles(
                checkpoint(
                    filter_by_sketch(
                        large_groups, _build_cross_block_tiles(sketch_members)
                    )
                )
            )
        )
        components = lowest_reachable(cross_block_edges.union(components))

    return signatures.join(components, "node", "left").selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups` with all their columns, deduplicated by id and text."""
    groups = near_duplicate_groups(docs, method, id_col, text_col).filter(
        "doc_id IS NOT NULL"
    )
    doc_status = groups.groupBy("doc_id").agg(
        every("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_ids = broadcast_if_small(doc_status.filter("NOT kept OR rows > 1"))

    df = tasks.numbered(docs)
    doc_id, text = (col(f"c{docs.columns.index(name)}") for name in (id_col, text_col))
    unique_rows = df.join(flagged_ids, doc_id == col("doc_id"), "anti")
    if flagged_ids.filter("kept").isEmpty():
        return unique_rows.toDF(*docs.columns)
    row_num = row_number().over(
        Window.partitionBy(doc_id, text).orderBy(to_json(struct(*df.columns)))
    )
    duplicate_id_rows = df.join(
        flagged_ids.filter("kept"), doc_id == col("doc_id"), "semi"
    ).withColumn("twin", row_num)
    return unique_rows.union(duplicate_id_rows.filter("twin = 1").drop("twin")).toDF(
        *docs.columns
    )
