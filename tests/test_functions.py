"""Test column expressions against plain Python equivalents. The malformed and random strings are synthetic."""

import csv
import io
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import create_df, money
from wagemill.functions.money import parse_money, whole_dollars
from wagemill.functions.text import (
    MISSING_MARKERS,
    SPACE,
    WHITE_SPACE,
    is_missing,
    strip,
    title_case,
)

batch_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def text_batch_strategy(alphabet: str, longest: int = 12):
    return st.lists(st.text(alphabet, max_size=longest), min_size=60, max_size=60)


def evaluate(spark, column_fn, values, dtype="string") -> list:
    df = create_df(spark, f"value {dtype}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def reference_parse_money(text: str) -> Decimal | None:
    cleaned = text.translate({ord("$"): None, ord(","): None}).strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned):
        return None
    amount = Decimal(cleaned)
    return (
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=40))
        if amount.copy_abs() < 10**36
        else None
    )


def test_whitespace_regex_matches_character_list(spark):
    characters = [chr(code) for code in range(0x3100)] + ["\ufeff"]
    matches = evaluate(spark, lambda text: text.rlike(SPACE), characters)
    assert (
        "".join(character for character, match in zip(characters, matches) if match)
        == WHITE_SPACE
    )
    assert len(WHITE_SPACE) == 29


@batch_settings
@given(texts=text_batch_strategy("aB \t\n\x1c\x00\xa0\u3000\u200b😀"))
def test_strip_matches_python(spark, texts):
    assert evaluate(spark, strip, texts) == [text.strip() for text in texts]


@batch_settings
@given(texts=text_batch_strategy("abXY '-,/1_[ñÑЖжßǆタ\u0301\n😀"))
def test_title_case_matches_python(spark, texts):
    assert evaluate(spark, title_case, texts) == [text.title() for text in texts]


def test_title_case_handles_long_strings_and_special_characters(spark):
    texts = [
        "MAYOR'S OFFICE",
        "1ST deputy",
        "ΟΔΥΣΣΕΥΣ ΣΑΣ",
        "İSTANBUL",
        "Ab " * 50_000,
        "Ab " * 50_000 + "x",
    ]
    assert evaluate(spark, title_case, [*texts, None]) == [
        *(text.title() for text in texts),
        None,
    ]


def test_missing_markers_match_only_whole_fields(spark):
    assert all(evaluate(spark, is_missing, [None, *MISSING_MARKERS]))
    assert not any(
        evaluate(spark, is_missing, [" N/A", "Na", "none", " ", ",", "NA,NULL", "N"])
    )


@batch_settings
@given(texts=text_batch_strategy("001595..e-+$, \xa0\x01d٣", longest=7))
def test_parse_money_matches_reference(spark, texts):
    assert evaluate(spark, parse_money, texts) == [
        reference_parse_money(text) for text in texts
    ]


def test_parse_money_handles_large_exponents_offset_by_long_mantissas(spark):
    texts = []
    for num_zeros in (800, 950, 9_990, 12_345, 123_456):
        for exponent in (num_zeros, num_zeros + 3, 10 * num_zeros + 7):
            texts += [
                f"125{'0' * num_zeros}e-{exponent}",
                f" -.{'0' * num_zeros}125E+00{exponent} ",
            ]
    assert evaluate(spark, parse_money, texts) == [
        reference_parse_money(text) for text in texts
    ]


def test_parse_money_edge_cases(spark):
    texts = [
        *[
            "$1,234.50",
            "-100.005",
            "1e3",
            "300.",
            ".5",
            "(500.00)",
            "-",
            "1d",
            "inf",
            "nan",
            "0x1F",
            "1\n",
            "1e",
        ],
        *[
            "0e99",
            "-0.0E+123456789",
            "1e-999999999",
            "1e999999999",
            "1e00000003",
            "1e35",
            "1e36",
            "1e5e5",
        ],
        *["9" * 36, "0" * 500 + "1", "0." + "4" * 500, "1e-12345 ", "0e1x"],
    ]
    assert evaluate(spark, parse_money, texts) == [
        reference_parse_money(text) for text in texts
    ]


def test_whole_dollars_round_half_to_even(spark):
    amounts = [
        money(amount) for amount in (0.5, 1.5, 2.5, 2.51, -1234.5, 999_999.5, -0.25)
    ]
    expected = ["$0", "$2", "$2", "$3", "$-1,234", "$1,000,000", "$0"]
    assert evaluate(spark, whole_dollars, amounts, "decimal(12,2)") == expected
