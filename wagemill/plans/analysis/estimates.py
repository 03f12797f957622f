"""Fast approximations for interactive use: quantiles from mergeable sketches, and a sample small enough to chart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from wagemill.operators.frames import checkpoint
from wagemill.operators.quantiles import QUARTILES
from wagemill.operators.wide import FULL_RANGE_FILTER, year_choice
from wagemill.sources.tables import read_wide


def estimate_thresholds(
    df: DataFrame, p: float = 0.99, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the quantile `p` per year and across all years, with a relative rank error of at most `rank_error`."""
    estimate = percentile_approx(
        col("total_comp").cast("double"), p, round(1 / rank_error)
    )
    yearly_stats = df.rollup("fiscal_year").agg(
        count("*").alias("row_count"), estimate.alias("threshold")
    )
    return yearly_stats.filter(col("row_count") > 0).select(
        year_choice(), "row_count", "threshold"
    )


def estimate_quartiles(df: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute the exact min and max and approximate quartiles per year and department."""
    comp = col("total_comp")
    stats = df.groupBy("fiscal_year", "department").agg(
        count("*").alias("row_count"),
        F.min(comp).alias("min_comp"),
        percentile_approx(
            comp.cast("double"), list(QUARTILES.values()), round(1 / rank_error)
        ).alias("at"),
        F.max(comp).alias("max_comp"),
    )
    quartiles = [col("at")[i].alias(name) for i, name in enumerate(QUARTILES)]
    return stats.select(
        "fiscal_year", "department", "row_count", "min_comp", *quartiles, "max_comp"
    )


def stratified_sample(df: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Sample up to `size` rows per department, with `weight` as the number of input rows each one represents.

    Rows with the lowest seeded hashes are selected, so the sample is independent of row order and retries. Each task
    shuffles only its local top `size` rows per department. The input is read twice, so checkpoint it if it is
    expensive to compute.
    """
    window = Window.partitionBy("department").orderBy(
        xxhash64(lit(seed), "fact_id"), "fact_id"
    )
    sampled = df.withColumn("place", row_number().over(window)).filter(
        col("place") <= size
    )
    weights = df.groupBy("department").agg(
        greatest(count("*") / size, lit(1.0)).alias("weight")
    )
    return sampled.join(weights, "department").select(*df.columns, "weight")


def approx_p99_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier threshold for each year filter option."""
    return estimate_thresholds(FULL_RANGE_FILTER.of(read_wide(spark, data_dir)))


def approx_box_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box plot statistics of total compensation for each department and year."""
    return estimate_quartiles(FULL_RANGE_FILTER.of(read_wide(spark, data_dir)))


def department_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible weighted sample of up to 200 records per department."""
    filtered = FULL_RANGE_FILTER.of(read_wide(spark, data_dir)).select(
        "fact_id", "department", "fiscal_year", "total_comp"
    )
    return stratified_sample(checkpoint(filtered), seed=seed)
