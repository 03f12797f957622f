"""Department spend breakdowns and year-over-year trends. No report filters are applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    lit,
    rank,
    regr_slope,
    struct,
    when,
)

from wagemill.functions.money import money_sum, or_zero, percent, total_comp
from wagemill.operators.wide import denormalize_facts
from wagemill.plans.reports.panels import yearly_totals
from wagemill.schema import CASH_PARTS, FACT_BENEFITS, WIDE_TABLES
from wagemill.sources.tables import read_warehouse, read_wide


def compute_year_over_year(wide_df: DataFrame) -> DataFrame:
    """Compute each department's yearly total, year-over-year growth, share of spend and rank."""
    total = col("total_comp")
    prior = col("prior_comp")
    prior_year_window = (
        Window.partitionBy("department").orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    year_window = Window.partitionBy("fiscal_year")
    return (
        yearly_totals(wide_df)
        .withColumn("prior_comp", F.max(total).over(prior_year_window))
        .withColumn("change_pct", when(prior > 0, percent(total - prior, prior)))
        .withColumn("share_pct", percent(total, F.sum(total).over(year_window)))
        .withColumn(
            "spend_rank", rank().over(year_window.orderBy(total.desc())).cast("long")
        )
    )


def compute_component_shares(facts: DataFrame) -> DataFrame:
    """Break down each department's yearly spend into nine components. Facts are aggregated before unpivoting."""
    components = [
        struct(
            lit(component).alias("component"),
            money_sum(component).alias("amount"),
            count_if(col(component) > 0).alias("paid_rows"),
        )
        for component in (*CASH_PARTS, *FACT_BENEFITS)
    ]
    return (
        facts.groupBy("fiscal_year", "department")
        .agg(
            array(*components).alias("components"),
            F.sum(total_comp()).alias("total_comp"),
        )
        .select("fiscal_year", "department", "total_comp", inline_outer("components"))
        .withColumn("share_pct", percent(col("amount"), col("total_comp")))
        .drop("total_comp")
    )


def compute_payroll_bridge(wide_df: DataFrame) -> DataFrame:
    """Break down each department's year-over-year change by joiners, leavers and stayers.

    Each row counts as `current` in its own year and as `prior` in the next, which avoids a self-join.
    """
    year = col("fiscal_year")
    prior = col("prior")
    current = col("current")
    employee_totals = (
        wide_df.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            "employee_id", "department", (year + col("ahead")).alias("fiscal_year")
        )
        .agg(
            F.sum(when(col("ahead") == 1, col("total_comp"))).alias("prior"),
            F.sum(when(col("ahead") == 0, col("total_comp"))).alias("current"),
        )
    )
    department_totals = employee_totals.groupBy("fiscal_year", "department").agg(
        count_if(prior.isNull()).alias("joiners"),
        count_if(current.isNull()).alias("leavers"),
        count_if(prior.isNotNull() & current.isNotNull()).alias("stayers"),
        money_sum(prior).alias("prior_comp"),
        money_sum(when(prior.isNull(), current)).alias("joiner_comp"),
        money_sum(when(current.isNull(), prior)).alias("leaver_comp"),
        money_sum(current - prior).alias("stayer_change"),
        money_sum(current).alias("current_comp"),
    )
    has_current_year, has_prior_year = (
        F.sum(col("stayers") + col(name)).over(Window.partitionBy(year)) > 0
        for name in ("joiners", "leavers")
    )
    return (
        department_totals.withColumn("has_both", has_current_year & has_prior_year)
        .filter("has_both")
        .drop("has_both")
    )


def forecast_spend(wide_df: DataFrame) -> DataFrame:
    """Fit a linear regression to each department's yearly totals and forecast the year after the latest in the data."""
    year = col("fiscal_year")
    total = col("total_comp").cast("double")
    trends = (
        yearly_totals(wide_df)
        .groupBy("department")
        .agg(
            count("*").cast("int").alias("year_count"),
            or_zero(regr_slope(total, year)).alias("yearly_change"),
            avg(year).alias("mean_year"),
            avg(total).alias("mean_comp"),
            F.max(year).alias("last_year"),
        )
        .withColumn("forecast_year", F.max("last_year").over(Window.partitionBy()) + 1)
    )
    forecast = col("mean_comp") + col("yearly_change") * (
        col("forecast_year") - col("mean_year")
    )
    return trends.select(
        "department",
        "year_count",
        "yearly_change",
        "forecast_year",
        forecast.alias("forecast_comp"),
    )


def department_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's yearly spend with its growth, share of the yearly total and rank."""
    return compute_year_over_year(read_wide(spark, data_dir))


def pay_component_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's yearly spend by its four cash and five benefit components."""
    return compute_component_shares(
        denormalize_facts(read_warehouse(spark, data_dir, WIDE_TABLES))
    )


def payroll_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drivers of each department's year-over-year change in spend and headcount."""
    return compute_payroll_bridge(read_wide(spark, data_dir))


def department_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each department's spending trend to the next fiscal year."""
    return forecast_spend(read_wide(spark, data_dir))
