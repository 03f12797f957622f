"""Test the vectorised helpers against pure Python reference implementations."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_df, reference_components, split_words
from tests.support import collect_sorted_rows
from wagemill.llm import arrays
from wagemill.llm.links import EDGE_SCHEMA, lowest_reachable
from wagemill.llm.words import TokenizedTexts


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \n\x00\x1cé😀", max_size=40), max_size=6))
def test_tokenization_matches_regex_and_word_hashes_do_not_collide(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert tokenized.stream.encode("latin-1").decode() == " ".join(["", *expected, ""])
    assert (
        len(set(tokenized.hashes))
        == len(set(expected))
        == len(set(zip(tokenized.hashes, expected)))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=60), st.integers(1, 55))
def test_rolling_min_and_hash_match_reference(numbers, width):
    values = np.array(numbers, np.uint64)
    padded = numbers + [0] * width
    assert arrays.rolling_min(values, width).tolist() == [
        min(numbers[start : start + width]) for start in range(len(numbers))
    ]
    assert arrays.rolling_hash(values, width).tolist() == [
        sum(
            value * arrays.GOLDEN_GAMMA**power
            for power, value in enumerate(reversed(padded[start : start + width]))
        )
        % 2**64
        for start in range(len(numbers))
    ]


@pytest.mark.parametrize("links_per_task", [1000, 20])
def test_connected_components_match_reference_with_one_or_many_partitions(
    spark, links_per_task
):
    rng = Random(1)
    edges = [(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(30)]
    edges += [(7, leaf) for leaf in range(50, 70)]
    component_ids = reference_components(range(-40, 70), edges)
    result_df = lowest_reachable(create_df(spark, edges, EDGE_SCHEMA), links_per_task)
    assert collect_sorted_rows(result_df) == [
        (node, root) for node, root in component_ids.items() if node != root
    ]
