"""Exact substring deduplication using sharded Aho-Corasick automata.

Documents are shuffled once, into shards of bounded size. All other shuffles carry only hashes or passages.

1. A window's *anchor* (minimizer) is the minimum hash of its word n-grams, so identical windows have the same anchor
   and adjacent windows usually share one. Counting anchors filters out most windows at a seventh of the cost of
   counting the windows directly.
2. The remaining candidate windows are counted by fingerprint. Recurring windows are chained into *passages*: runs of
   windows that always occur together, so every occurrence of such a window is part of an occurrence of its passage.
3. Each passage is routed to the shards that contain its first window. Each shard compiles its passages into automata
   and scans its documents with them. Matching uses the actual words, so a hash collision never causes a removal.

Each shard emits a hash only once, regardless of its frequency, so a very common passage does not cause data skew.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from wagemill.llm import arrays, tasks
from wagemill.llm.words import TokenizedTexts
from wagemill.session import get_shuffle_partitions

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
SHARD_BYTES = 4 * 2**20
# A trie uses about 60 bytes of memory per byte of passage text.
AUTOMATON_BYTES = 2**21
# Tries are deallocated recursively, so depth must be limited: long passages are split and very long words are hashed.
PASSAGE_BYTES = 8192
_WORD_BYTES = 128
_LONG_WORD = re.compile(f"(?<= )[^ ]{{{_WORD_BYTES + 1},}}")
_SHARDS_PER_CORE = 4
_SHARDS_PER_BUCKET = 3
_SHARDS_PER_ROUTE = 1024

_ANCHOR_SCHEMA = (
    "bucket int, anchor array<bigint>, repeated array<boolean>, shard array<int>"
)
_WINDOW_SCHEMA = (
    "bucket int, fingerprint array<bigint>, doc_id array<bigint>, origin array<int>, shard array<int>, "
    "place array<int>, occurrences array<bigint>, follower array<int>"
)
_FIRST_OCCURRENCE_SCHEMA = (
    "shard int, place array<int>, occurrences array<bigint>, continues array<boolean>"
)
_PASSAGE_SCHEMA = "bucket int, fingerprint bigint, doc_id bigint, start int, n_words int, occurrences bigint, passage string"
_ROUTE_SCHEMA = (
    "shards array<int>, doc_id bigint, start int, n_words int, passage string"
)
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept_text string"


class _Windows(NamedTuple):
    """A columnar batch of windows, each with the location of one occurrence.

    `place` and `origin` are the word positions in the shard at which the window and its document start.
    `follower` is the hash of the next word if it is the same for every occurrence, and 0 otherwise.
    """

    fingerprint: np.ndarray
    doc_id: np.ndarray
    origin: np.ndarray
    shard: np.ndarray
    place: np.ndarray
    occurrences: np.ndarray
    follower: np.ndarray

    def merged(self) -> "_Windows":
        """Deduplicate by fingerprint, keeping the first occurrence and summing the counts."""
        order = np.lexsort(
            (self.shard, self.place - self.origin, self.doc_id, self.fingerprint)
        )
        starts = arrays.run_bounds(self.fingerprint[order])[:-1]
        mins, maxs = (
            ufunc.reduceat(self.follower[order], starts)
            for ufunc in (np.minimum, np.maximum)
        )
        return _Windows(*(values[order[starts]] for values in self))._replace(
            occurrences=np.add.reduceat(self.occurrences[order], starts),
            follower=np.where(mins == maxs, mins, 0),
        )


class _Shard:
    """A shard's documents, sorted deterministically so that word positions (`place`) are stable across passes."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = self.docs["shard"][0].as_py()
        self.ids = self.docs["doc_id"].to_numpy()
        self.words = TokenizedTexts(self.docs["text"])

    def stretches(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start position and length of each run of windows that share an anchor occurrence."""
        ngram_size = min(ANCHOR_WORDS, window)
        ngram_hashes = arrays.rolling_hash(self.words.hashes, ngram_size).view(np.int64)
        anchors = arrays.rolling_min(ngram_hashes, window - ngram_size + 1)
        positions = arrays.concat_ranges(
            self.words.first[:-1], np.maximum(self.words.counts - window + 1, 0)
        )
        is_run_start = np.ones(len(anchors) + 1, bool)
        is_run_start[1:-1] = (anchors[1:] != anchors[:-1]) | (
            anchors[:-1] == ngram_hashes[:-1]
        )
        is_run_start[self.words.first] = True
        run_starts = np.flatnonzero(is_run_start[positions])
        return (
            anchors[positions[run_starts]],
            positions[run_starts],
            np.diff(run_starts, append=len(positions)),
        )

    def identify(
        self, positions: np.ndarray, window: int, buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's bucket and fingerprint, hashed separately so the total hash bits grow with the data."""
        hash_a, hash_b = (
            arrays.rolling_hash(self.words.hashes, window, base)
            for base in (arrays.MIX_A, arrays.MIX_B)
        )
        return (arrays.mix64(hash_a[positions]) % buckets).astype(np.int32), hash_b[
            positions
        ].view(np.int64)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map word positions in the shard to document ids and word offsets within those documents."""
        doc_idx = self.words.text_of(positions)
        return self.ids[doc_idx], positions - self.words.first[doc_idx]


def _list_anchors(window: int, buckets: int, docs: pa.Table) -> list:
    shard = _Shard(docs)
    anchors, counts = np.unique(shard.stretches(window)[0], return_counts=True)
    return tasks.pack(
        anchors % buckets, anchors, counts > 1, np.full(len(anchors), shard.number)
    )


def _find_recurring_anchors(bucket: pa.Table) -> list:
    anchors, repeated, shards = tasks.unpack_columns(
        bucket, "anchor", "repeated", "shard"
    )
    _, inverse, shard_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    is_recurring = repeated | (shard_counts[inverse] > 1)
    return tasks.pack(shards[is_recurring], anchors[is_recurring])


def _list_windows(
    window: int, buckets: int, docs: pa.Table, recurring: pa.Table
) -> list:
    shard = _Shard(docs)
    anchors, run_starts, run_lengths = shard.stretches(window)
    is_candidate = (
        arrays.find_sorted_indices(
            anchors, np.sort(*tasks.unpack_columns(recurring, "anchor"))
        )
        >= 0
    )
    positions = arrays.concat_ranges(
        run_starts[is_candidate], run_lengths[is_candidate]
    )
    follower_hashes = np.append(shard.words.hashes.astype(np.int32) | 1, np.int32(0))
    follower_hashes[shard.words.first] = 0
    bucket, fingerprint = shard.identify(positions, window, buckets)
    (doc_id, start), ones = shard.locate(positions), np.ones_like(positions)
    location = doc_id, positions - start, ones * shard.number, positions
    windows = _Windows(
        fingerprint, *location, ones, follower_hashes[positions + window]
    ).merged()
    # Sort by position so that adjacent entries share document fields, which compress well in the shuffle.
    order = np.argsort(windows.place)
    return tasks.pack(
        bucket[np.searchsorted(positions, windows.place[order])],
        *(values[order] for values in windows),
    )


def _find_first_occurrences(bucket: pa.Table) -> list:
    windows = _Windows(*tasks.unpack_columns(bucket, *_Windows._fields)).merged()
    windows = _Windows(*(values[windows.occurrences > 1] for values in windows))
    return tasks.pack(
        windows.shard, windows.place, windows.occurrences, windows.follower != 0
    )


def _chain_passages(
    window: int, buckets: int, docs: pa.Table, firsts: pa.Table
) -> tuple:
    """Merge consecutive windows into a passage when neither occurs without the other."""
    shard = _Shard(docs)
    columns = tasks.unpack_columns(firsts, "place", "occurrences", "continues")
    order = np.argsort(columns[0])
    positions, occurrences, continues = (values[order] for values in columns)
    chain_keys = (
        positions - np.arange(len(positions)),
        occurrences,
        arrays.offsets(~continues)[:-1],
    )
    byte_offsets = (
        shard.words.spaces[positions]
        - shard.words.spaces[positions - shard.locate(positions)[1]]
    )
    bounds = arrays.run_bounds(*chain_keys, byte_offsets // PASSAGE_BYTES)
    starts = positions[bounds[:-1]]
    n_words = np.diff(bounds) + window - 1
    texts = [
        shard.words.phrase(start, end)[1:-1].encode("latin-1")
        for start, end in zip(starts, starts + n_words)
    ]
    return (
        *shard.identify(starts, window, buckets),
        *shard.locate(starts),
        n_words,
        occurrences[bounds[:-1]],
        texts,
    )


def _route_passages(bucket: pa.Table, passages: pa.Table) -> tuple:
    """List each passage's target shards, split into rows of bounded length so the fan-out can run in parallel."""
    passages = passages.sort_by("fingerprint")
    fingerprints, shards = tasks.unpack_columns(bucket, "fingerprint", "shard")
    passage_idx = arrays.find_sorted_indices(
        fingerprints, passages["fingerprint"].to_numpy()
    )
    shards = shards[passage_idx >= 0]
    passage_idx = passage_idx[passage_idx >= 0]
    route_keys, shard_lists = tasks.pack(
        passage_idx << 32 | shards // _SHARDS_PER_ROUTE, shards
    )
    return (
        shard_lists,
        *passages.select(["doc_id", "start", "n_words", "passage"])
        .take(route_keys >> 32)
        .columns,
    )


def _hash_long_words(phrase: str) -> str:
    """Replace each word longer than `_WORD_BYTES` with a digest of that length."""
    return _LONG_WORD.sub(
        lambda match: hashlib.sha512(match[0].encode()).hexdigest()[1:] + "\n", phrase
    )


def _find_occurrences(
    words: TokenizedTexts, passages: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and exclusive end word position of every match."""
    lengths = words.ends - words.starts
    normalize = _hash_long_words if (lengths > _WORD_BYTES).any() else str
    space_offsets = arrays.offsets(np.minimum(lengths, _WORD_BYTES) + 1)

    def iter_matches() -> Iterator[tuple[int, int]]:
        for chunk in arrays.slices_by_size(
            pc.binary_length(passages).to_numpy(), AUTOMATON_BYTES
        ):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for index, passage in enumerate(
                passages[chunk].cast(pa.large_binary()).to_pylist(), chunk.start
            ):
                automaton.add_word(normalize(f" {passage.decode('latin-1')} "), index)
            automaton.make_automaton()
            for doc_start, doc_end in zip(words.first, words.first[1:]):
                doc_offset = int(space_offsets[doc_start])
                for end, index in automaton.iter(
                    normalize(words.phrase(doc_start, doc_end))
                ):
                    yield index, doc_offset + end

    passage_idx, ends = np.fromiter(iter_matches(), np.dtype((np.int64, 2))).T
    return passage_idx, np.searchsorted(space_offsets, ends)


def _remove_word_spans(words: TokenizedTexts, doc_idx: int, spans: np.ndarray) -> bytes:
    """Remove word spans along with their trailing whitespace, or leading whitespace at the end of the document."""
    segments = []
    position = words.text_starts[doc_idx]
    doc_end = words.text_starts[doc_idx + 1] - 1
    for start, end in spans:
        segment = words.raw[position : words.starts[start]]
        if end == words.first[doc_idx + 1]:
            return b"".join([*segments, segment.rstrip()])
        segments.append(segment)
        position = words.starts[end]
    return b"".join([*segments, words.raw[position:doc_end]])


def _remove_repeats(docs: pa.Table, passages: pa.Table) -> tuple:
    shard = _Shard(docs)
    words = shard.words
    passage_idx, ends = _find_occurrences(words, passages["passage"])
    first_id, first_start, n_words = (
        passages[name].to_numpy()[passage_idx]
        for name in ("doc_id", "start", "n_words")
    )
    doc_id, start = shard.locate(ends - n_words)
    is_duplicate = (doc_id > first_id) | ((doc_id == first_id) & (start > first_start))

    n_starts, n_ends = (
        np.bincount(pos[is_duplicate], minlength=len(words.spaces))
        for pos in (ends - n_words, ends)
    )
    removed = np.flatnonzero(np.cumsum(n_starts - n_ends))
    doc_idx = words.text_of(removed)
    runs = arrays.run_bounds(removed - np.arange(len(removed)), doc_idx)
    spans = np.stack([removed[runs[:-1]], removed[runs[1:] - 1] + 1], axis=1)
    span_doc_idx = doc_idx[runs[:-1]]
    bounds = np.searchsorted(span_doc_idx, np.arange(len(words.first)))
    relative_spans = pa.StructArray.from_arrays(
        list(spans.T - words.first[span_doc_idx]), ["start", "end"]
    )
    return (
        *shard.docs.drop_columns(["shard", "doc_id"]).columns,
        words.counts,
        np.bincount(doc_idx, minlength=len(docs)),
        pa.ListArray.from_arrays(bounds, relative_spans),
        [
            _remove_word_spans(words, row, spans[bounds[row] : bounds[row + 1]])
            for row in range(len(docs))
        ],
    )


def _find_passages(
    docs: DataFrame, window: int, id_col: str, text_col: str, shard_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the sharded documents, each shard's candidate windows, and the recurring passages."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    doc_id = coalesce(
        col(f"c{docs.columns.index(id_col)}").cast("bigint"), lit(2**63 - 1)
    )
    df = tasks.numbered(docs).withColumnRenamed(
        f"c{docs.columns.index(text_col)}", "text"
    )
    total_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + tasks.ROW_BYTES)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        tasks.num_partitions_for(df.select(total_bytes).first()[0], shard_bytes),
        _SHARDS_PER_CORE * n_cores,
    )
    params = window, max(
        tasks.num_partitions_for(n_shards, _SHARDS_PER_BUCKET),
        get_shuffle_partitions(docs.sparkSession),
    )
    shard = pmod(xxhash64(doc_id, "text"), lit(n_shards)).cast("int")
    shards = df.withColumns({"doc_id": doc_id, "shard": shard})

    anchors = tasks.map_groups(
        shards, ["shard"], _ANCHOR_SCHEMA, partial(_list_anchors, *params)
    )
    recurring = tasks.map_groups(
        anchors, ["bucket"], "shard int, anchor array<bigint>", _find_recurring_anchors
    )
    windows = tasks.map_cogroups(
        shards, recurring, ["shard"], _WINDOW_SCHEMA, partial(_list_windows, *params)
    )
    firsts = tasks.map_groups(
        windows, ["bucket"], _FIRST_OCCURRENCE_SCHEMA, _find_first_occurrences
    )
    return (
        shards,
        windows,
        tasks.map_cogroups(
            shards,
            firsts,
            ["shard"],
            _PASSAGE_SCHEMA,
            partial(_chain_passages, *params),
        ),
    )


def find_recurring_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find passages of at least `window` words that occur more than once.

    Each row has the `passage`, its `n_words` and `occurrences`, and the `doc_id` and `start` of its first occurrence.
    """
    passages = _find_passages(docs, window, id_col, text_col, shard_bytes)[2]
    return passages.select("passage", "n_words", "occurrences", "doc_id", "start")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in its document or in one with a lower id.

    Adds `n_words`, `n_removed`, `removed` (zero-based word spans, end exclusive) and `kept_text`, which preserves
    the whitespace between the remaining words. Existing columns with these names are replaced. Words are split on
    ASCII whitespace and compared verbatim, and duplicates are always detected against the original input.

    Null text is treated as empty, and long texts are never truncated. Null ids sort last. Rows that share an id are
    ordered by word position only, so duplicate rows remove nothing from each other and get the same result.
    Empty input returns an empty DataFrame. Each task needs about 60 times `shard_bytes` of memory.
    """
    shards, windows, passages = _find_passages(
        docs, window, id_col, text_col, shard_bytes
    )
    routes = tasks.map_cogroups(
        windows, passages, ["bucket"], _ROUTE_SCHEMA, _route_passages
    )
    routes = routes.repartition("doc_id", "start", array_min("shards"))
    exploded = routes.withColumn("shard", explode("shards")).drop("shards")
    result = tasks.map_cogroups(
        shards,
        exploded,
        ["shard"],
        tasks.build_output_schema(docs, _RESULT_SCHEMA),
        _remove_repeats,
    )
    return tasks.restore_column_names(result, docs.columns)
