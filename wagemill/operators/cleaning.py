"""Cleaning pipeline for raw records, defined as an ordered, extensible sequence of DataFrame transformations.

Each step skips columns that are missing from the input, and unknown columns pass through.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wagemill.functions.money import or_zero, parse_money
from wagemill.functions.text import null_if_missing, or_empty, strip, title_case
from wagemill.operators.frames import computed_once
from wagemill.schema import CLEAN_AMOUNTS, EMPLOYEE_KEY

Step = Callable[[DataFrame], DataFrame]


def _transform_columns(
    records: DataFrame, columns: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    existing_cols = set(records.columns)
    return records.withColumns(
        {column: func(col(column)) for column in columns if column in existing_cols}
    )


def _text_columns(records: DataFrame) -> list[str]:
    return [column for column, dtype in records.dtypes if dtype == "string"]


def parse_amounts(records: DataFrame) -> DataFrame:
    """Parse string amount columns into exact monetary values. Unparseable values become null."""
    amount_cols = [
        column for column in _text_columns(records) if column in CLEAN_AMOUNTS
    ]
    return computed_once(_transform_columns(records, amount_cols, parse_money))


def zero_missing_amounts(records: DataFrame) -> DataFrame:
    return _transform_columns(records, CLEAN_AMOUNTS, or_zero)


def null_missing_text(records: DataFrame) -> DataFrame:
    """Replace missing-value markers such as `N/A` with null. Runs before trimming, so padded markers stay as text."""
    return _transform_columns(records, _text_columns(records), null_if_missing)


def trim_text(records: DataFrame) -> DataFrame:
    return _transform_columns(records, _text_columns(records), strip)


def title_case_keys(records: DataFrame) -> DataFrame:
    return _transform_columns(records, EMPLOYEE_KEY, title_case)


def empty_missing_keys(records: DataFrame) -> DataFrame:
    """Replace a null name, department or title with an empty string, so it joins and groups like any other value."""
    return _transform_columns(records, EMPLOYEE_KEY, or_empty)


def drop_repeats(records: DataFrame) -> DataFrame:
    """Deduplicate on all columns except `src_row`, keeping the lowest `src_row` and adding a `copies` count.

    Partial aggregation merges duplicates before the shuffle, so heavily duplicated records do not cause skew.
    """
    dedup_cols = [column for column in records.columns if column != "src_row"]
    deduplicated = records.groupBy(*dedup_cols).agg(
        F.min("src_row").alias("src_row"), count("*").alias("copies")
    )
    return deduplicated.select(*records.columns, "copies")


MONEY_STEPS: tuple[Step, ...] = (parse_amounts, zero_missing_amounts)
TEXT_STEPS: tuple[Step, ...] = (null_missing_text, trim_text, title_case_keys)
KEY_STEPS: tuple[Step, ...] = (*TEXT_STEPS, empty_missing_keys)
FIELD_STEPS: tuple[Step, ...] = (*MONEY_STEPS, *TEXT_STEPS)
ALL_STEPS: tuple[Step, ...] = (*FIELD_STEPS, drop_repeats)


def clean(records: DataFrame, steps: Iterable[Step] = ALL_STEPS) -> DataFrame:
    """Apply the cleaning steps in order. All except `drop_repeats` are row-level and also support streaming."""
    return reduce(lambda df, step: df.transform(step), steps, records)
