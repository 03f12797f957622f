"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    lower_ascii,
    reference_components,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support import read_rows, collect_sorted_rows
from wagemill.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from wagemill.llm.queries import minhash_dedup


def get_shingles(text: str | None, width: int) -> set:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_duplicate_groups(docs, width: int) -> Counter:
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in docs]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = []
    for (left_id, left), (right_id, right) in combinations(valid_docs, 2):
        overlap = len(left & right)
        if 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            edges.append((left_id, right_id))
    group_ids = reference_components([doc_id for doc_id, _ in docs], edges)
    return Counter(
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("width, block_docs, crowd_size", [(2, 8, 20), (5, 512, 2000)])
def test_groups_match_pairwise_reference(
    spark, monkeypatch, width, block_docs, crowd_size
):
    """Cover a large cluster spanning the threshold, a transitive chain, pairs at the threshold, and edge cases."""
    monkeypatch.setattr("wagemill.llm.minhash.ROWS_PER_SALT", crowd_size)
    rng = Random(3)
    original = prose(rng, 120)
    chain = [prose(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, original, rng.randrange(11)) for _ in range(120)
    ]
    texts = [
        *variants,
        *(apply_random_edits(rng, text, 2) for text in variants[:40]),
        *chain,
        *[original.upper()] * 30,
    ]
    for num_shingles in (4, 40, 79):
        words = [f"p{num_shingles}x{i}" for i in range(200)]
        texts += [
            " ".join(words[: count + width - 1])
            for count in (num_shingles, -(-num_shingles * 5 // 4))
        ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "two one", "É", "é"]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs += [
        docs[0],
        (None, original),
        (600, chain[0]),
        (600, "lone words here"),
        (601, "Lone words  here"),
    ]

    docs_df = with_extra_columns(create_df(spark, docs), "node", "digest", "kept")
    groups_df = near_duplicate_groups(
        docs_df, MinHash(shingle_words=width), block_docs=block_docs
    )
    assert Counter(collect_sorted_rows(groups_df)) == reference_duplicate_groups(
        docs, width
    )


def test_finds_duplicates_among_documents_with_shared_boilerplate(spark):
    """The pairs have so few unique words that they mostly collide only in the large boilerplate buckets."""
    rng = Random(5)
    boilerplate = prose(rng, 100)
    suffixes = [
        [f"d{doc}w{word}" for word in range(rng.choice((11, 13, 14, 16, 60, 80)))]
        for doc in range(150)
    ]
    docs = list(
        enumerate(
            " ".join([boilerplate, *suffix])
            for suffix in [*suffixes, *(suffix[:-5] for suffix in suffixes[:20])]
        )
    )
    groups_df = near_duplicate_groups(create_df(spark, docs), block_docs=4)
    assert Counter(collect_sorted_rows(groups_df)) == reference_duplicate_groups(
        docs, 5
    )


@pytest.mark.parametrize(
    "col, probes, close",
    [
        (0, range(6), [0, 1]),
        (1, [0, 2, 4], [0, 1]),
        (1, [0, 1], []),
        (1, range(6), []),
        (1, [], []),
    ],
)
def test_screening_keeps_only_similar_sketches_from_different_components(
    col, probes, close
):
    rng, minhash = Random(6), MinHash()
    boilerplate = prose(rng, 200)
    first, second, *others = (f"{boilerplate} {prose(rng, 120)}" for _ in range(4))
    texts = [
        first,
        apply_random_edits(rng, first, 5),
        second,
        apply_random_edits(rng, second, 5),
        *others,
    ]
    columns = {
        "leader": [9] * 6,
        "row": [0] * 6,
        "col": [col] * 6,
        "node": range(6),
        "component": [0, 1, 2, 2, 4, 5],
    }
    columns |= {
        "probes": [node in probes for node in range(6)],
        "sketch": minhash.sign(pa.array(texts))[3],
    }
    assert minhash.screen(pa.table(columns))[1].to_pylist() == close


def test_odd_sketches_estimate_high_similarities_accurately():
    rng, minhash = Random(4), MinHash(shingle_words=2)
    original = prose(rng, 1000)
    texts = [
        original,
        *(apply_random_edits(rng, original, num_edits) for num_edits in range(70)),
        prose(rng, 1000),
    ]
    sketches = np.array(
        [
            np.frombuffer(sketch, np.uint64)
            for sketch in minhash.sign(pa.array(texts))[3]
        ]
    )
    estimates = minhash.estimate(np.bitwise_count(sketches ^ sketches[0]).sum(axis=1))
    shingle_sets = [get_shingles(text, 2) for text in texts]
    exact = np.array(
        [
            len(shingles & shingle_sets[0]) / len(shingles | shingle_sets[0])
            for shingles in shingle_sets
        ]
    )
    assert (
        np.abs(estimates - exact)[exact > 0.9].max() < 0.04
        and np.abs(estimates - exact)[:-1].mean() < 0.02
    )
    assert estimates[-1] < 0.6 < minhash.cutoff < estimates[exact >= 0.8].min()


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = [
        (2, "a b"),
        (1, "A B"),
        (1, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    deduped_df = drop_near_duplicates(
        with_extra_columns(create_df(spark, docs), "kept", "twin")
    )
    expected = [(None, "a b"), (1, "A B"), (3, None), (4, None), (5, "c")]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept", "twin") == [
        (*row, "kept", "twin") for row in expected
    ]


def test_minhash_dedup_matches_pairwise_reference(spark, tiny_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")]
    assert Counter(
        collect_sorted_rows(minhash_dedup(spark, tiny_dir))
    ) == reference_duplicate_groups(docs, 2)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_df(spark, [])).collect() == []
