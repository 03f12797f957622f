"""Streaming jobs that clean and merge raw records and monitor their data quality.

These jobs use no watermarks: payroll corrections can arrive more than a year late and must still be included.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    date_from_unix_date,
    floor,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from wagemill.functions.money import parse_money
from wagemill.functions.text import is_missing, strip
from wagemill.operators.cleaning import FIELD_STEPS, clean
from wagemill.operators.dimensions import first_facts
from wagemill.operators.validation import validate_rows, loadable, refused
from wagemill.operators.wide import wide_amount_columns
from wagemill.schema import CLEAN_AMOUNTS, EMPLOYEE_KEY, FACT_KEY
from wagemill.streaming.replay import replay_as_stream
from wagemill.streaming.sinks import (
    AppendSink,
    BatchSink,
    MergeSink,
    year_hash_partition,
    build_fan_out_writer,
    build_stream_writer,
)


def clean_records(spark: SparkSession, root: str) -> AppendSink:
    return AppendSink(spark, f"{root}/clean")


def merged_facts(spark: SparkSession, root: str) -> MergeSink:
    return MergeSink(
        spark, f"{root}/facts", first_facts, year_hash_partition(*EMPLOYEE_KEY)
    )


def refused_records(spark: SparkSession, root: str) -> AppendSink:
    return AppendSink(spark, f"{root}/refused")


def daily_counts(spark: SparkSession, root: str) -> BatchSink:
    return BatchSink(spark, f"{root}/daily_counts")


def append_distinct(raw: DataFrame, root: str) -> DataStreamWriter:
    """Append deduplicated, cleaned records to `clean_records`, dropping duplicates however late they arrive.

    `dropDuplicates` would send all duplicates of a record to one task, whereas partial aggregation combines them
    before the shuffle. A record is new if all its occurrences have the same batch timestamp. The state holds every
    distinct record, so use the RocksDB state store.
    """
    records = clean(raw.drop("src_row", "received_at"), FIELD_STEPS)
    new_records = (
        records.withColumn("batch_time", current_timestamp())
        .groupBy(*records.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return build_stream_writer(
        new_records, root, clean_records(raw.sparkSession, root), mode="update"
    )


def merge_facts(raw: DataFrame, root: str) -> DataStreamWriter:
    """Keep the lowest `src_row` per employee and year in `merged_facts`. Oversized records go to `refused_records`."""
    spark = raw.sparkSession
    sink_transforms = {
        merged_facts(spark, root): loadable,
        refused_records(spark, root): refused,
    }
    return build_fan_out_writer(
        validate_rows(clean(raw, FIELD_STEPS)), root, sink_transforms
    )


def compute_daily_quality(raw: DataFrame) -> DataFrame:
    """Count all rows, rows missing a key and rows with an unparseable amount, per UTC received date and fiscal year."""
    has_missing_key = reduce(
        or_,
        (
            is_missing(column) | (strip(column) == "")
            for column in map(col, EMPLOYEE_KEY)
        ),
    )
    has_invalid_amount = reduce(
        or_,
        (
            ~is_missing(column) & parse_money(column).isNull()
            for column in map(col, CLEAN_AMOUNTS)
        ),
    )
    utc_day = date_from_unix_date(
        floor(unix_seconds("received_at") / 86_400).cast("int")
    )
    flagged = raw.withColumns(
        {
            "received_day": utc_day,
            "lacks_key": has_missing_key,
            "unreadable": has_invalid_amount,
        }
    )
    return flagged.groupBy("received_day", "fiscal_year").agg(
        count("*").alias("row_count"),
        count_if("lacks_key").alias("missing_key_rows"),
        count_if("unreadable").alias("unreadable_rows"),
    )


def watch_quality(raw: DataFrame, root: str) -> DataStreamWriter:
    """Overwrite `daily_counts` after each micro-batch. The state holds one row per day and fiscal year."""
    return build_stream_writer(
        compute_daily_quality(raw),
        root,
        daily_counts(raw.sparkSession, root),
        mode="complete",
    )


def stream_clean_distinct(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean `raw_pay` as a stream and return the deduplicated records."""
    return clean_records(
        spark, replay_as_stream(spark, data_dir, "raw_pay", append_distinct, output)
    ).read()


def stream_fact_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge `raw_pay` into facts as a stream, resolving duplicates by source order even when rows arrive late."""
    facts = merged_facts(
        spark, replay_as_stream(spark, data_dir, "raw_pay", merge_facts, output)
    ).read()
    totals = facts.select(*FACT_KEY, "src_row", *wide_amount_columns())
    return totals.select(
        *FACT_KEY, "src_row", "total_cash", "total_benefits", "total_comp"
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay `raw_pay` as a stream and return the daily counts of missing keys and unparseable amounts."""
    return daily_counts(
        spark, replay_as_stream(spark, data_dir, "raw_pay", watch_quality, output)
    ).read()
