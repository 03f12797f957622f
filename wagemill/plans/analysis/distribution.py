"""Exact pay distribution statistics, built on distributed ranking to avoid single-task sorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from wagemill.functions.money import or_zero, percent, safe_divide
from wagemill.operators.frames import broadcast_if_small, checkpoint
from wagemill.operators.quantiles import (
    quantile_columns,
    tail_floors,
    tail_thresholds,
    thresholds,
)
from wagemill.operators.ranking import Ranking, top_k_per_group, compute_value_ranks
from wagemill.operators.trimming import trim_outliers
from wagemill.operators.wide import FULL_RANGE_FILTER
from wagemill.schema import FACT_KEY
from wagemill.sources.tables import read_wide

DEPARTMENT_YEAR = ["fiscal_year", "department"]
TITLE_YEAR = ["job_title", "fiscal_year"]

_RECORD_COLUMNS = ("fact_id", *FACT_KEY, "total_comp")
_BAND_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def compute_inequality(wide_df: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and top-decile share of positive total compensation per year and department.

    No self-join is needed: in the sum of pairwise differences, a value is added once for each smaller value and
    subtracted once for each larger one.
    """
    value, ties, rows_below, size = map(col, ("value", "ties", "below", "size"))
    rows_above = size - rows_below - ties
    total = F.sum(value * ties)
    top_decile_count = greatest(
        lit(0), least(ties, expr("(size + 9) DIV 10") - rows_above)
    )
    ranks = compute_value_ranks(
        wide_df.filter(col("total_comp") > 0), "total_comp", DEPARTMENT_YEAR
    )
    return ranks.groupBy(*DEPARTMENT_YEAR).agg(
        F.sum(ties).alias("row_count"),
        safe_divide(
            F.sum(value.cast("double") * ties * ((rows_below - rows_above) / size)),
            total,
        ).alias("gini"),
        percent(F.sum(value * top_decile_count), total).alias("top_tenth_pct"),
    )


def compute_pay_bands(wide_df: DataFrame) -> DataFrame:
    """Compute the min, max and 10th, 50th and 90th percentiles of positive base pay per title and year."""
    ranks = compute_value_ranks(
        wide_df.filter(col("base_pay") > 0), "base_pay", TITLE_YEAR
    )
    bands = ranks.groupBy(*TITLE_YEAR).agg(
        F.sum("ties").alias("row_count"),
        F.min("value").alias("min_pay"),
        *quantile_columns(_BAND_PERCENTILES),
        F.max("value").alias("max_pay"),
    )
    return bands.withColumns(
        {band: col(band).cast("double") for band in _BAND_PERCENTILES}
    )


def compute_yearly_thresholds(df: DataFrame, p: float = 0.99) -> DataFrame:
    """Compute the exact quantile `p` of total compensation as `threshold`, per year and department."""
    return thresholds(
        compute_value_ranks(df, "total_comp", DEPARTMENT_YEAR), DEPARTMENT_YEAR, p
    ).drop("rows_above")


def filter_above_threshold(df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Return rows whose total compensation is strictly above the `threshold` for their year and department."""
    outliers = df.join(thresholds_df, DEPARTMENT_YEAR).filter(
        col("total_comp") > col("threshold")
    )
    return outliers.select(*df.columns, col("threshold").cast("double"))


def find_yearly_outliers(df: DataFrame, p: float = 0.99) -> DataFrame:
    """Return rows above the exact quantile `p` for their year and department. Only the upper tails are ranked."""
    lower_bounds = broadcast_if_small(tail_floors(df, "total_comp", DEPARTMENT_YEAR, p))
    tails = checkpoint(
        df.join(lower_bounds, DEPARTMENT_YEAR).filter(col("total_comp") >= col("floor"))
    )
    thresholds_df = broadcast_if_small(
        tail_thresholds(tails, "total_comp", DEPARTMENT_YEAR, p)
    )
    return filter_above_threshold(tails.select(*df.columns), thresholds_df)


def compute_peer_ranks(wide_df: DataFrame) -> DataFrame:
    """Compute each row's total compensation percentile rank and ratio to the median within its title and year."""
    df = checkpoint(wide_df.select("fact_id", *TITLE_YEAR, "total_comp"))
    ranked = Ranking(df, col("total_comp"), TITLE_YEAR).with_standing()
    peer_groups = ranked.withColumnRenamed("total_comp", "value").groupBy(*TITLE_YEAR)
    medians = broadcast_if_small(peer_groups.agg(*quantile_columns({"median": 0.5})))
    median = col("median")
    return ranked.join(medians, TITLE_YEAR).select(
        *df.columns,
        col("size").alias("peer_count"),
        or_zero(safe_divide(col("below"), col("size") - 1)).alias("percentile_rank"),
        median.cast("double").alias("peer_median"),
        when(median > 0, safe_divide(col("total_comp"), median)).alias("median_ratio"),
    )


def pay_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compensation inequality for each department and year."""
    return compute_inequality(read_wide(spark, data_dir))


def title_pay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact base pay percentiles for each job title and year."""
    return compute_pay_bands(read_wide(spark, data_dir))


def top_earners_by_department(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Report the top `k` earners per department and year, including ties and those above the range filter."""
    return top_k_per_group(
        read_wide(spark, data_dir).select(*_RECORD_COLUMNS),
        "total_comp",
        DEPARTMENT_YEAR,
        k,
    )


def outliers_by_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers for every year and department, using each group's own 99th percentile."""
    return find_yearly_outliers(
        FULL_RANGE_FILTER.of(read_wide(spark, data_dir)).select(*_RECORD_COLUMNS)
    )


def peer_pay_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each employee's compensation against peers with the same job title and year."""
    return compute_peer_ranks(read_wide(spark, data_dir))


def fence_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean per department by iteratively removing box plot outliers until none remain."""
    return trim_outliers(read_wide(spark, data_dir), "total_comp", ["department"])
