"""Test substring deduplication against a reference implementation that indexes every word window."""

import math
import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    create_df,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support import final_plan, collect_sorted_rows
from wagemill.llm.queries import substring_dedup
from wagemill.llm.substrings import find_recurring_passages, remove_repeated_passages


def get_word_windows(text: str | None, window: int) -> list[tuple]:
    words = split_words(text)
    return [
        tuple(words[start : start + window]) for start in range(len(words) - window + 1)
    ]


def reference_substring_dedup(docs, window: int) -> Counter:
    doc_windows = [
        (math.inf if doc_id is None else doc_id, get_word_windows(text, window))
        for doc_id, text in docs
    ]
    first_seen = {}
    for sort_key, windows in doc_windows:
        for start, words in enumerate(windows):
            first_seen[words] = min(
                first_seen.get(words, (sort_key, start)), (sort_key, start)
            )
    deduped = Counter()
    for (doc_id, text), (sort_key, windows) in zip(docs, doc_windows):
        duplicate_starts = [
            start
            for start, words in enumerate(windows)
            if first_seen[words] < (sort_key, start)
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduped[
            doc_id,
            text,
            tuple(
                word
                for index, word in enumerate(split_words(text))
                if index not in removed
            ),
        ] += 1
    return deduped


def make_overlapping_docs() -> list[tuple]:
    """Generate overlapping excerpts, texts with a two-word vocabulary, a passage in a third of rows, and edge cases."""
    rng = Random(2)
    sources = [prose(rng, 90).split() for _ in range(4)]
    boilerplate = prose(rng, 25)

    def sample_excerpt() -> str:
        start = rng.randrange(60)
        return rng.choice([" ", "\n", "  \t"]).join(
            rng.choice(sources)[start : start + rng.randrange(45)]
        )

    texts = [
        f"{prose(rng, 9)} {sample_excerpt()} {prose(rng, rng.randrange(3))} {sample_excerpt()}"
        for _ in range(120)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=120)) for _ in range(20)]
    texts += [
        f"{prose(rng, 12)} {boilerplate} {prose(rng, 12)}" for _ in range(80)
    ] + EDGE_CASE_TEXTS
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    extra_text = prose(rng, 40)
    return [
        *docs,
        (900, extra_text),
        (900, extra_text),
        (900, f"shifted {extra_text}"),
        (None, extra_text),
        (None, None),
        (2**62, boilerplate),
    ]


@pytest.mark.parametrize("window", [1, 5, 20])
def test_removes_only_later_occurrences_of_each_window(spark, window):
    docs = make_overlapping_docs()
    docs_df = with_extra_columns(create_df(spark, docs), "shard", "N_WORDS", "c0")
    rows = remove_repeated_passages(docs_df, window, shard_bytes=30_000).collect()
    actual = Counter(
        (row.doc_id, row.text, tuple(split_words(row.kept_text))) for row in rows
    )
    assert actual == reference_substring_dedup(docs, window)
    for row in rows:
        assert (row.shard, row.c0, row["odd.name"], row.n_words) == (
            "shard",
            "c0",
            {"k": 1},
            len(split_words(row.text)),
        )
        assert row.n_removed == sum(end - start for start, end in row.removed)
        assert row.n_removed == row.n_words - len(split_words(row.kept_text))
        assert row.n_removed or row.kept_text == (row.text or "")


def test_merges_co_occurring_windows_into_passages(spark):
    docs_df = create_df(
        spark, [(1, "a b c d e f"), (2, "x\na b c d e f\n\ny  z"), (3, "q c d e\n")]
    )
    passages_df = find_recurring_passages(docs_df, 3)
    deduped_df = remove_repeated_passages(docs_df, 3)
    assert collect_sorted_rows(passages_df) == [
        ("a b c d", 4, 2, 1, 0),
        ("c d e", 3, 3, 1, 2),
        ("d e f", 3, 2, 1, 3),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "kept_text") == [
        (1, "a b c d e f"),
        (2, "x\ny  z"),
        (3, "q"),
    ]


def test_deduplicates_very_long_documents_and_words(spark):
    long_text = prose(Random(3), 150_000)
    long_word = "é" * 500_000
    docs = [
        (1, long_text),
        (2, long_text),
        (3, f"{long_word} b c d"),
        (4, f"x {long_word} b c y"),
        (5, f"{long_word}z b c"),
    ]
    deduped_df = remove_repeated_passages(create_df(spark, docs), 3).filter(
        "doc_id > 1"
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "removed") == [
        (2, [(0, 150_000)]),
        (3, []),
        (4, [(1, 4)]),
        (5, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []


def test_substring_dedup_matches_reference_sql_and_scans_input_once(spark, tiny_dir):
    report_df = substring_dedup(spark, tiny_dir)
    assert len(re.findall("FileScan parquet", final_plan(report_df))) == 1
    assert collect_sorted_rows(report_df) == run_reference_sql(
        "substring_dedup", tiny_dir
    )
