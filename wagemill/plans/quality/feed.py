"""Feed health checks: incomplete downloads and year-over-year schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    explode,
    get,
    lag,
    lit,
    posexplode_outer,
    row_number,
    transform,
    when,
)

from wagemill.functions.money import or_zero
from wagemill.operators.frames import checkpoint_and_measure
from wagemill.sources.feed import assess, compute_scan_status
from wagemill.sources.headers import clean_names_of, snake_name_of
from wagemill.sources.tables import read_for_parsing


def _count_key_usage(pages_df: DataFrame) -> DataFrame:
    """Return the lexicographically first source header and the record count per year and clean column name.

    Records with no keys get a null name. Records are grouped by key list first, so each name is normalized
    once per schema rather than once per record.
    """
    schemas_df = (
        assess(pages_df)
        .select("fiscal_year", explode("record_keys").alias("keys"))
        .groupBy("fiscal_year", "keys")
        .count()
        .withColumn("names", transform("keys", snake_name_of))
        .withColumn("names", clean_names_of(col("names")))
    )
    exploded_df = schemas_df.select(
        "*", posexplode_outer("names").alias("place", "clean_name")
    )
    is_first_occurrence = array_position("names", col("clean_name")) == col("place") + 1
    return exploded_df.groupBy("fiscal_year", "clean_name").agg(
        F.min(get("keys", "place")).alias("source_header"),
        F.sum(when(is_first_occurrence, col("count"))).alias("record_count"),
    )


def detect_schema_drift(pages_df: DataFrame) -> DataFrame:
    """For each year with records, classify how every column seen in any year changed from the previous year."""
    usage_df, metrics = checkpoint_and_measure(
        _count_key_usage(pages_df), collect_set("fiscal_year").alias("years")
    )
    years = explode(lit(list(metrics["years"])).cast("array<int>")).alias("fiscal_year")
    expected_df = (
        usage_df.select("clean_name").dropna().distinct().select(years, "clean_name")
    )

    window = Window.partitionBy("clean_name").orderBy("fiscal_year")
    current_header = col("source_header")
    previous_header = lag("source_header").over(window)
    drift = (
        when(
            current_header.isNull(),
            when(previous_header.isNull(), "absent").otherwise("dropped"),
        )
        .when(row_number().over(window) == 1, "first")
        .when(previous_header.isNull(), "added")
        .when(current_header != previous_header, "respelled")
        .otherwise("same")
    )
    joined_df = expected_df.join(usage_df, ["fiscal_year", "clean_name"], "left")
    return joined_df.withColumns(
        {"record_count": or_zero("record_count"), "drift": drift}
    )


def feed_scan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each resource in `feed_pages` is fully downloaded, and where to resume a failed download."""
    return compute_scan_status(assess(read_for_parsing(spark, data_dir, "feed_pages")))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source columns in `feed_pages` are added, dropped or renamed from year to year."""
    return detect_schema_drift(read_for_parsing(spark, data_dir, "feed_pages"))
