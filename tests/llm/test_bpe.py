"""Test byte-level BPE against tiktoken."""

import hashlib
import sys
import unicodedata
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, with_extra_columns
from tests.support import read_rows, collect_sorted_rows
from wagemill.llm import bpe
from wagemill.llm.compiled_bpe import SHORT_BYTES, CompiledBpe
from wagemill.llm.queries import BYTE_VOCABULARY, bpe_round_trip
from wagemill.llm.tables import tokenizer_file
from wagemill.llm.tokens import pack_ids


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_ids(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.ByteBpe.from_file(tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def expected(vocabulary):
    return make_tiktoken_encoder(vocabulary.ranks)


@given(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 5))))
def test_rank_queue_orders_by_rank_then_position(entries):
    queue = bpe.RankQueue(300_000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


@settings(deadline=None, max_examples=300)
@given(st.text("ab e'st1 \n\t\x1c\x85 !é日😀", max_size=60))
def test_token_ids_match_tiktoken(vocabulary, expected, text):
    assert vocabulary.encode(text) == expected(text)


def test_compiled_bpe_matches_byte_bpe_for_short_and_long_pre_tokens(vocabulary):
    runs = (
        fragment * length
        for fragment in ("ab", "é", "😀", "\n", " ")
        for length in (1, 7, SHORT_BYTES, SHORT_BYTES + 1)
    )
    text = "It's <|endoftext|> 12".join(runs)
    assert CompiledBpe(vocabulary.ranks).encode(text) == vocabulary.encode(text)


def test_unicode_character_classes_match_tiktoken(vocabulary, expected):
    chars = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) not in ("Cs", "Co", "Cn")
    ]
    text = "".join(f"{char}'s" for char in chars[:3000] + chars[3000::11])
    assert vocabulary.encode(text) == expected(text)


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", max_size=40),
)
def test_handles_merges_that_create_lower_rank_pairs(tokens, text):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    assert bpe.ByteBpe(ranks).encode(text) == make_tiktoken_encoder(ranks)(text)


def test_round_trip_handles_edge_cases_and_long_pre_token(spark, vocabulary, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "<|endoftext|>",
        "".join(Random(7).choices("etaoin", k=100_000)),
    ]
    encoded_df = bpe.encode(
        with_extra_columns(create_df(spark, enumerate(texts)), "token_ids", "other"),
        vocabulary,
    )
    actual = collect_sorted_rows(
        bpe.decode(encoded_df, vocabulary),
        "doc_id",
        "token_ids",
        "n_tokens",
        "decoded",
        "other",
    )
    assert actual == [
        (
            doc_id,
            expected(text),
            len(expected(text)) // 4,
            (text or "").encode(),
            "other",
        )
        for doc_id, text in enumerate(texts)
    ]
    assert bpe.round_trip(create_df(spark, []), vocabulary).collect() == []


def test_out_of_vocabulary_ids_decode_to_null(vocabulary):
    packed_ids = [
        pack_ids([vocabulary.size]),
        pack_ids([1, 2**32 - 1]),
        b"odd",
        vocabulary.encode("fine"),
    ]
    assert vocabulary.decode_all(pa.array(packed_ids)).to_pylist() == [
        None,
        None,
        None,
        b"fine",
    ]


def test_round_trip_report_matches_tiktoken(spark, tiny_dir, expected):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = expected(text)
        return (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    docs = read_rows(tiny_dir, "documents")
    assert collect_sorted_rows(bpe_round_trip(spark, tiny_dir)) == sorted(
        build_expected_row(row["doc_id"], row["text"]) for row in docs
    )
