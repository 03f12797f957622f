"""Strict validation of clean rows before the warehouse load, with a reason for each rejected row."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from wagemill.errors import HeaderError
from wagemill.functions.money import exceeds_storage_limit, parse_number
from wagemill.functions.text import SPACE, or_empty, strip
from wagemill.operators.frames import computed_once
from wagemill.schema import (
    CLEAN_AMOUNTS,
    CLEAN_MONEY_TYPE,
    CORRUPT_RECORD,
    EMPLOYEE_KEY,
    FACT_AMOUNTS,
    STORED_MONEY_TYPE,
)

YEAR_COLUMNS = ("fiscal_year", "fiscalyear")

_INTEGER = rf"^{SPACE}*+([+-]?\d++){SPACE}*+\z"
_BLANK = rf"^[{SPACE},]*+\z"


def parse_fiscal_year(df: DataFrame) -> Column:
    """Parse the fiscal year from either of the `YEAR_COLUMNS`, returning null if it is unparseable."""
    year_cols = [
        col(name).cast("string") for name in YEAR_COLUMNS if name in df.columns
    ]
    if not year_cols:
        raise HeaderError(
            f"Clean rows need one of the columns {', '.join(YEAR_COLUMNS)}"
        )
    raw_year = coalesce(*(nullif(year_col, lit("")) for year_col in year_cols))
    return regexp_extract(raw_year, _INTEGER, 1).try_cast("smallint").cast("int")


def _parse_amount(column: str, dtype: str | None) -> tuple[Column, Column]:
    """Return the amount as the money type, and a predicate for whether its source field is a non-blank string."""
    if dtype == "string":
        return parse_number(col(column)), ~col("source")[column].rlike(_BLANK)
    return (col(column) if dtype else lit(None)).cast(CLEAN_MONEY_TYPE), lit(False)


def validate_rows(df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Cast clean rows to the warehouse types and add the validation result as `verdict`.

    The verdict is the first match among `malformed`, `bad_year`, `bad_amount` and `overflow`, otherwise `ok`.
    Only `ok` rows have a year and amounts, which use the fact table's column names. Input amounts may be strings
    or numbers; missing or blank ones become null. For rejected rows, `source` holds the original record.
    """
    if missing := [
        column for column in ("src_row", *EMPLOYEE_KEY) if column not in df.columns
    ]:
        raise HeaderError(f"Clean rows lack the columns {', '.join(missing)}")
    dtypes = dict(df.dtypes)
    amounts = {
        fact_col: _parse_amount(name, dtypes.get(name))
        for name, fact_col in zip(CLEAN_AMOUNTS, FACT_AMOUNTS)
    }
    parsed = df.select(
        "src_row",
        *passthrough_cols,
        *EMPLOYEE_KEY,
        struct("*").alias("source"),
        parse_fiscal_year(df).alias("fiscal_year"),
        *(amount.alias(fact_col) for fact_col, (amount, _) in amounts.items()),
    ).transform(computed_once)
    has_bad_amount = reduce(
        or_,
        (
            col(fact_col).isNull() & has_value
            for fact_col, (_, has_value) in amounts.items()
        ),
    )
    is_malformed = (
        col("source")[CORRUPT_RECORD].isNotNull()
        if CORRUPT_RECORD in dtypes
        else lit(False)
    )
    verdict = (
        when(is_malformed, "malformed")
        .when(col("fiscal_year").isNull(), "bad_year")
        .when(has_bad_amount, "bad_amount")
        .when(
            exceeds_storage_limit(greatest(*FACT_AMOUNTS))
            | exceeds_storage_limit(least(*FACT_AMOUNTS)),
            "overflow",
        )
        .otherwise("ok")
    )
    return computed_once(parsed.withColumn("verdict", verdict)).select(
        "src_row",
        *passthrough_cols,
        "verdict",
        strip(or_empty("name")).alias("name"),
        or_empty("department").alias("department"),
        or_empty("job_title").alias("job_title"),
        when(is_loadable(), col("fiscal_year")).alias("fiscal_year"),
        *(
            when(is_loadable(), col(fact_col).cast(STORED_MONEY_TYPE)).alias(fact_col)
            for fact_col in FACT_AMOUNTS
        ),
        when(~is_loadable(), col("source")).alias("source"),
    )


def is_loadable() -> Column:
    return col("verdict") == "ok"


def loadable(checked: DataFrame) -> DataFrame:
    """Return the typed rows that passed `validate_rows`."""
    return checked.filter(is_loadable()).drop("verdict", "source")


def refused(checked: DataFrame) -> DataFrame:
    """Return the original records that failed `validate_rows`, with the rejection reason."""
    return checked.filter(~is_loadable()).select(
        "src_row", col("verdict").alias("reason"), "source"
    )
