"""Base pay prediction by job, trained on prior fiscal years."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    try_divide,
)

from wagemill.functions.money import or_zero
from wagemill.operators.frames import broadcast_if_small, checkpoint_and_measure
from wagemill.sources.delivery import output_folder, write_figures
from wagemill.sources.tables import read_wide

_JOB_KEY = ["department", "job_title"]
# Coarse to fine. Each level's median is shrunk towards the running estimate, using its prior weight as a pseudo-count.
_GROUPING_LEVELS = (["department"], ["job_title"], _JOB_KEY)
_PRIOR_WEIGHTS = (1.0, 0.25, 2.0)
_MEDIAN_ACCURACY = 1000


def _approx_median(column: str) -> Column:
    return percentile_approx(column, 0.5, _MEDIAN_ACCURACY)


def _estimate_yearly_growth(train_df: DataFrame) -> float:
    """Estimate the slope of log pay on fiscal year within job titles, to control for changes in job mix."""
    title_stats_df = train_df.groupBy("job_title").agg(
        regr_sxy("log_pay", "fiscal_year").alias("sxy"),
        regr_sxx("log_pay", "fiscal_year").alias("sxx"),
    )
    return title_stats_df.select(
        or_zero(try_divide(F.sum("sxy"), F.sum("sxx")))
    ).first()[0]


def predict_base_pay(train_df: DataFrame, jobs_df: DataFrame, year: int) -> DataFrame:
    """Return `predicted_pay` in `year` for each department and title in `jobs_df`.

    Training rows must have positive base pay, which is first adjusted for growth to the target year. Each job's
    median is shrunk towards the title, department and global medians, more strongly for small samples, so an
    unseen title still gets a finite prediction.
    """
    log_df = train_df.withColumn("log_pay", log("base_pay"))
    log_df = log_df.withColumn(
        "log_pay",
        col("log_pay") + _estimate_yearly_growth(log_df) * (year - col("fiscal_year")),
    )
    estimates_df = jobs_df.withColumn(
        "estimate", log_df.select(_approx_median("log_pay")).scalar()
    )
    for level, prior_weight in zip(_GROUPING_LEVELS, _PRIOR_WEIGHTS):
        medians_df = log_df.groupBy(*level).agg(
            _approx_median("log_pay").alias("median"), count("*").alias("rows")
        )
        adjustment = (
            (col("median") - col("estimate"))
            * col("rows")
            / (col("rows") + prior_weight)
        )
        estimates_df = estimates_df.join(medians_df, level, "left")
        estimates_df = estimates_df.select(
            *_JOB_KEY, (col("estimate") + or_zero(adjustment)).alias("estimate")
        )
    return estimates_df.select(*_JOB_KEY, exp("estimate").alias("predicted_pay"))


def score_latest_year(wide_df: DataFrame) -> tuple[DataFrame, dict]:
    """Train on prior years and return predictions for the latest year with their mean absolute error.

    The metrics also include the error of a baseline that always predicts the training median.
    """
    paid_df = wide_df.filter(col("base_pay") > 0).select(
        "fact_id", *_JOB_KEY, "base_pay", "fiscal_year"
    )
    paid_df, years = checkpoint_and_measure(
        paid_df, F.min("fiscal_year").alias("first"), F.max("fiscal_year").alias("last")
    )
    columns = ["fact_id", *_JOB_KEY, "base_pay", "predicted_pay"]
    if years["first"] == years["last"]:
        return (
            paid_df.filter(lit(False))
            .withColumn("predicted_pay", lit(0.0))
            .select(*columns),
            {},
        )

    is_latest = col("fiscal_year") == years["last"]
    train_df = paid_df.filter(~is_latest)
    test_df = paid_df.filter(is_latest)
    predictions_df = broadcast_if_small(
        predict_base_pay(train_df, test_df.select(*_JOB_KEY).distinct(), years["last"])
    )
    scored_df = test_df.join(predictions_df, _JOB_KEY).select(*columns)
    metrics_df = scored_df.withColumn(
        "baseline", train_df.select(_approx_median("base_pay")).scalar()
    ).select(
        avg(F.abs(col("base_pay") - col("predicted_pay"))).alias("mean_absolute_error"),
        avg(F.abs(col("base_pay") - col("baseline")).cast("double")).alias(
            "baseline_error"
        ),
    )
    return scored_df, metrics_df.first().asDict()


def base_pay_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return actual and predicted base pay for the latest year, and write the error metrics to `output`."""
    output = output_folder(spark, output, "base-pay-model")
    scored_df, metrics = score_latest_year(read_wide(spark, data_dir))
    write_figures(spark, output, metrics)
    return scored_df
