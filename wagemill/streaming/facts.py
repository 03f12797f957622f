"""Streaming aggregates and outlier alerts on facts, joined to the static employee, department and title tables."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from wagemill.functions.money import money_mean, money_sum, total_comp
from wagemill.operators.frames import broadcast_if_stored_small
from wagemill.operators.wide import wide_rows, join_job_dimensions
from wagemill.plans.analysis.distribution import (
    filter_above_threshold,
    compute_yearly_thresholds,
)
from wagemill.schema import WIDE_TABLES, Warehouse
from wagemill.session import get_shuffle_partitions
from wagemill.sources.releases import write_once
from wagemill.sources.tables import read_warehouse
from wagemill.streaming.replay import replay_as_stream
from wagemill.streaming.sinks import AppendSink, BatchSink, build_stream_writer


def department_summary(spark: SparkSession, root: str) -> BatchSink:
    return BatchSink(spark, f"{root}/department_summary")


def outlier_alerts(spark: SparkSession, root: str) -> AppendSink:
    return AppendSink(spark, f"{root}/alerts")


def build_employee_lookup(warehouse: Warehouse, root: str, *columns: str) -> DataFrame:
    """Snapshot `employee_id` and the given columns to a lookup table under `root`, bucketed by id.

    Bucketing means a join shuffles only the micro-batch, never the employees. Bucket metadata lives in the catalog
    rather than the files, but the DataFrame retains it, so the catalog entry can be dropped immediately.
    """
    spark = warehouse.employees.sparkSession
    table_name = f"employees_{uuid.uuid4().hex}"
    employees = join_job_dimensions(warehouse.employees, warehouse).select(
        col("id").alias("employee_id"), *columns
    )
    writer = employees.repartition(
        get_shuffle_partitions(spark), "employee_id"
    ).write.option("path", f"{root}/lookups/{table_name}")
    writer.bucketBy(get_shuffle_partitions(spark), "employee_id").sortBy(
        "employee_id"
    ).saveAsTable(table_name, format="parquet")
    lookup = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return lookup


def _select_fact_totals(facts: DataFrame) -> DataFrame:
    return facts.select(
        col("id").alias("fact_id"),
        "employee_id",
        "fiscal_year",
        total_comp().alias("total_comp"),
    )


def keep_totals(facts: DataFrame, root: str, warehouse: Warehouse) -> DataStreamWriter:
    """Overwrite `department_summary` after each micro-batch. There is no watermark, so late facts are included."""
    totals = (
        _select_fact_totals(facts)
        .join(build_employee_lookup(warehouse, root, "department"), "employee_id")
        .groupBy("fiscal_year", "department")
        .agg(
            count("*").alias("row_count"),
            money_sum("total_comp").alias("total_comp"),
            money_mean("total_comp").alias("avg_comp"),
            F.max("total_comp").alias("max_comp"),
        )
    )
    return build_stream_writer(
        totals, root, department_summary(facts.sparkSession, root), mode="complete"
    )


def raise_alerts(facts: DataFrame, root: str, warehouse: Warehouse) -> DataStreamWriter:
    """Append facts above their department's prior-year 99th percentile to `outlier_alerts`.

    Thresholds are computed from the stored facts on the first run only, so they stay the same across restarts.
    """
    thresholds_path = write_once(
        compute_yearly_thresholds(wide_rows(warehouse)), f"{root}/thresholds"
    )
    thresholds = facts.sparkSession.read.parquet(thresholds_path).withColumn(
        "fiscal_year", col("fiscal_year") + 1
    )
    min_thresholds = broadcast_if_stored_small(
        thresholds.groupBy("fiscal_year").agg(F.min("threshold").alias("floor"))
    )
    candidates = (
        _select_fact_totals(facts)
        .join(min_thresholds, "fiscal_year")
        .filter(col("total_comp") > col("floor"))
    )
    enriched = candidates.join(
        build_employee_lookup(warehouse, root, "name", "department"), "employee_id"
    )
    records = enriched.select(
        "fact_id", "name", "department", "fiscal_year", "total_comp"
    )
    alerts = filter_above_threshold(records, broadcast_if_stored_small(thresholds))
    return build_stream_writer(alerts, root, outlier_alerts(facts.sparkSession, root))


def stream_department_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay `compensation` as a stream and return the final yearly department totals."""
    job = partial(keep_totals, warehouse=read_warehouse(spark, data_dir, WIDE_TABLES))
    return department_summary(
        spark, replay_as_stream(spark, data_dir, "compensation", job, output)
    ).read()


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay `compensation` as a stream and return the outlier alerts."""
    job = partial(raise_alerts, warehouse=read_warehouse(spark, data_dir, WIDE_TABLES))
    return outlier_alerts(
        spark, replay_as_stream(spark, data_dir, "compensation", job, output)
    ).read()
