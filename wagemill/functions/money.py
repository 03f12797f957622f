"""Parsing, aggregation and formatting of exact monetary amounts."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    count,
    format_number,
    lit,
    nullif,
    regexp_extract,
    replace,
    try_divide,
)

from wagemill.functions.text import SPACE
from wagemill.schema import (
    CLEAN_MONEY_TYPE,
    FACT_BENEFITS,
    GROUP_TOTAL_TYPE,
    ROW_TOTAL_TYPE,
    TOTAL_CASH,
)

STORAGE_LIMIT = 10**10

# Captures the part of a padded number to cast. Spark rejects zero with a large exponent and is slow on long
# exponents, so the capture stops once the remaining characters cannot affect the value in cents: after four
# exponent digits, plus one per order of magnitude of the number's length, starting at 900 characters.
_PLAIN = r"\d++\.?+\d*+\z"
_ZERO = rf"[+-]?(?:0++\.?0*+|\.0++)(?=[eE][+-]?\d++{SPACE}*+\z)"
_EXPONENT = r"[eE][+-]?0*\d{1,4}" + "".join(
    rf"(?:(?<=\S{{{9 * 10**power}}})\d)?+" for power in range(2, 9)
)
_GENERAL = rf"[+-]?(?:\d++\.?\d*+|\.\d++)(?:{_EXPONENT})?+(?=\d*+{SPACE}*+\z)"
_NUMBER = rf"^{SPACE}*+({_PLAIN}|{_ZERO}|{_GENERAL})"


def parse_number(text: Column) -> Column:
    """Parse a number, ignoring commas and padding, and round to cents (half away from zero). Null if invalid.

    Deliberately uses one regex match and one cast: the generated code for ten amount columns must stay within
    the JVM's method size limit for compilation.
    """
    number = regexp_extract(replace(text, lit(",")), _NUMBER, 1)
    return nullif(number, lit("")).try_cast(CLEAN_MONEY_TYPE)


def parse_money(text: Column) -> Column:
    """Parse an amount like `parse_number`, also ignoring dollar signs."""
    return parse_number(replace(text, lit("$")))


def exceeds_storage_limit(amount: Column) -> Column:
    """Return whether an amount has more digits than the fact table can store."""
    return F.abs(amount) >= STORAGE_LIMIT


def or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def sum_row_amounts(amount_cols: Iterable[str]) -> Column:
    """Sum the given amount columns row-wise, treating nulls as 0."""
    return reduce(add, map(or_zero, amount_cols)).cast(ROW_TOTAL_TYPE)


def total_benefits() -> Column:
    return sum_row_amounts(FACT_BENEFITS)


def total_comp() -> Column:
    """Return a fact row's total cash (as reported, never recomputed) plus its five benefit columns."""
    return sum_row_amounts((TOTAL_CASH, *FACT_BENEFITS))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum over a group, or 0 if it has no non-null amounts."""
    return or_zero(F.sum(amount)).cast(GROUP_TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division keeps only six places. Return null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    return safe_divide(part, total) * 100


def money_mean(amount: Column | str) -> Column:
    """Return the group mean, computed from the exact sum so that it does not depend on row order."""
    return safe_divide(F.sum(amount), count(amount))


def whole_dollars(amount: Column | str) -> Column:
    """Format an amount as `$1,234` or `$-1,234`, rounding half to even."""
    return concat(lit("$"), format_number(bround(amount), 0))


def format_fixed_point(
    number: Column, scale: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a number with `scale` decimal places and no thousands separators, preserving nulls."""
    return concat(
        lit(prefix), number.cast(f"decimal(38,{scale})").cast("string"), lit(suffix)
    )
