"""Fixed-effects regression of log compensation on department, job title and fiscal year."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, exp, lit, log

from wagemill.errors import ConvergenceError
from wagemill.operators.frames import checkpoint_and_measure
from wagemill.sources.tables import read_wide

FACTORS = ["department", "job_title", "fiscal_year"]

_REG_PARAM = 1e-11
_TOLERANCE = 1e-5
_MAX_FITS = 100


def _one_hot_encode(df: DataFrame) -> DataFrame:
    levels, indexes, dummies = (
        [f"{factor}_{suffix}" for factor in FACTORS]
        for suffix in ("level", "index", "dummies")
    )
    # Prefix each level with its factor name, because levels become feature names and those cannot be empty.
    prefixed_df = df.withColumns(
        {level: concat_ws("=", lit(name), name) for level, name in zip(levels, FACTORS)}
    )
    stages = [
        StringIndexer(inputCols=levels, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=dummies),
        VectorAssembler(inputCols=dummies, outputCol="features"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(prefixed_df)
        .transform(prefixed_df)
        .select(*df.columns, "features")
    )


def _least_squares_residuals(df: DataFrame) -> DataFrame:
    """Regress `residual` on `features` and replace it with the weighted least-squares residual.

    The features are collinear, so the solver needs slight regularization. Refitting the residuals until
    convergence removes both the regularization bias and any solver error (iterated Tikhonov regularization).
    """
    regression = LinearRegression(
        labelCol="residual", weightCol="row_count", regParam=_REG_PARAM, tol=1e-12
    )
    for _ in range(_MAX_FITS):
        fitted_df = regression.fit(df).transform(df)
        fitted_df, step = checkpoint_and_measure(
            fitted_df, F.max(F.abs("prediction")).alias("largest")
        )
        df = fitted_df.withColumn("residual", col("residual") - col("prediction")).drop(
            "prediction"
        )
        if step["largest"] < _TOLERANCE:
            return df
    raise ConvergenceError(
        f"Fitted log pay still moves by {step['largest']} after {_MAX_FITS} fits"
    )


def fit_expected_compensation(wide_df: DataFrame) -> DataFrame:
    """Return the geometric mean of positive total compensation and its fitted value per department, title and year.

    Log compensation is fitted as a sum of the three effects. Least squares on group means weighted by row
    count has the same solution as a row-level fit, so the facts are scanned only once.
    """
    paid_df = wide_df.filter(col("total_comp") > 0)
    log_comp = col("log_comp")
    means_df = paid_df.groupBy(*FACTORS).agg(
        count("*").alias("row_count"), avg(log("total_comp")).alias("log_comp")
    )
    groups_df, metrics = checkpoint_and_measure(
        means_df.withColumn("residual", log_comp), count("*").alias("cells")
    )
    if metrics["cells"]:
        groups_df = _least_squares_residuals(_one_hot_encode(groups_df))
    expected = exp(log_comp - col("residual"))
    return groups_df.select(
        *FACTORS,
        "row_count",
        exp(log_comp).alias("actual_comp"),
        expected.alias("expected_comp"),
    )


def department_title_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and expected compensation for each department, job title and fiscal year."""
    return fit_expected_compensation(read_wide(spark, data_dir))
