"""Data profiling of raw records before they are loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from wagemill.functions.money import exceeds_storage_limit, parse_money
from wagemill.functions.text import is_missing, strip, title_case
from wagemill.operators.cleaning import KEY_STEPS, clean
from wagemill.operators.wide import year_choice
from wagemill.schema import CLEAN_AMOUNTS, EMPLOYEE_KEY
from wagemill.sources.tables import read_for_parsing, read_table

# 2^14 registers give a distinct count with a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# A frequent-items sketch of this size keeps each value's count error below 0.1% of the total row count.
_MAX_TRACKED_VALUES = 4096


def _most_frequent(column: str) -> Column:
    """Return the mode of `column` from pre-aggregated `rows` counts, breaking ties by code point order."""
    return F.min(when(col(column).isNotNull(), struct(-col("rows"), column)))[column]


def profile_amounts(raw_df: DataFrame) -> DataFrame:
    """Count, per year and amount column, the values that parse, are cleaned to 0, or would be rejected on load."""
    raw_value = col("field")
    amount = col("amount")
    is_unparseable = amount.isNull() & ~is_missing(raw_value)
    checks = {
        "missing": is_missing(raw_value),
        "parsed": amount.isNotNull(),
        "unreadable": is_unparseable,
        "negative": amount < 0,
        "too_large": exceeds_storage_limit(amount),
    }
    amount_structs = (
        struct(lit(name).alias("amount_name"), col(name).alias("field"))
        for name in CLEAN_AMOUNTS
    )
    return (
        raw_df.select("fiscal_year", inline(array(*amount_structs)))
        .withColumn("amount", parse_money(raw_value))
        .withColumns({"text": when(is_unparseable, raw_value), **checks})
        .groupBy("fiscal_year", "amount_name", "text")
        .agg(
            count("*").alias("rows"),
            *(count_if(check).alias(check) for check in checks),
        )
        .groupBy("fiscal_year", "amount_name")
        .agg(
            *(F.sum(check).alias(check) for check in checks),
            _most_frequent("text").alias("top_unreadable"),
        )
    )


def spellings(
    raw_df: DataFrame, fields: Sequence[str] = ("department", "job_title")
) -> DataFrame:
    """Summarize the raw spellings of each normalized value. Pre-aggregating normalizes each spelling only once."""
    return (
        raw_df.unpivot([], list(fields), "field_name", "spelling")
        .filter(~is_missing(col("spelling")))
        .groupBy("field_name", "spelling")
        .agg(count("*").alias("rows"))
        .groupBy("field_name", title_case(strip(col("spelling"))).alias("clean_value"))
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("spellings"),
            _most_frequent("spelling").alias("top_spelling"),
            F.max("rows").alias("top_count"),
        )
    )


def estimate_distinct_employees(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct employees per department and year with HyperLogLog, merging sketches for all-year totals."""
    return (
        clean(raw_df, KEY_STEPS)
        .groupBy("department", "fiscal_year")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("name", "job_title"), _HLL_REGISTER_BITS).alias(
                "sketch"
            ),
        )
        .groupingSets(
            [["department", "fiscal_year"], ["department"]], "department", "fiscal_year"
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("employee_estimate"),
        )
        .select("department", year_choice(), "row_count", "employee_estimate")
    )


def find_heavy_hitters(raw_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every cleaned name, department and title that occurs in at least `min_share` of the rows.

    Less frequent values may be included, but none below half that threshold. Each task emits one small sketch
    per field, so the long tail of rare names is never shuffled.
    """
    top_k = int(2 / min_share)
    max_tracked = max(_MAX_TRACKED_VALUES, int(32 / min_share))
    sketches = [
        expr(f"approx_top_k({field}, {top_k}, {max_tracked})").alias(field)
        for field in EMPLOYEE_KEY
    ]
    return (
        clean(raw_df, KEY_STEPS)
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", list(EMPLOYEE_KEY), "field_name", "frequent")
        .select(
            "rows",
            "field_name",
            inline("frequent").alias("clean_value", "row_estimate"),
        )
        .filter(col("row_estimate") >= col("rows") * (0.75 * min_share))
        .drop("rows")
    )


def money_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, negative and oversized amounts in `raw_pay` per year and amount column."""
    return profile_amounts(read_for_parsing(spark, data_dir, "raw_pay"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the department and job title spellings in `raw_pay` that map to the same dimension member."""
    return spellings(read_table(spark, data_dir, "raw_pay"))


def approx_distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's distinct employees in `raw_pay`, per year and across all years."""
    return estimate_distinct_employees(read_for_parsing(spark, data_dir, "raw_pay"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names, departments and titles that occur in about 1% or more of `raw_pay`, such as placeholder names."""
    return find_heavy_hitters(read_for_parsing(spark, data_dir, "raw_pay"))
