"""Streaming ingestion of feed pages into landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    map_values,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from wagemill.functions.money import or_zero
from wagemill.operators.frames import broadcast_if_small
from wagemill.sources.feed import PAGE_KEY, is_valid_page, parse
from wagemill.streaming.replay import replay_as_stream
from wagemill.streaming.sinks import (
    AppendSink,
    MergeSink,
    year_hash_partition,
    build_fan_out_writer,
)


def _without_superseded(rows: DataFrame) -> DataFrame:
    """Keep the pages or records with the highest page id at each offset.

    Few pages are superseded, so their ids can usually be broadcast to avoid shuffling the records.
    """
    pages = rows.select(*PAGE_KEY, "page_id").distinct()
    latest_pages = pages.groupBy(*PAGE_KEY).agg(F.max("page_id").alias("page_id"))
    superseded_ids = pages.select("page_id").join(latest_pages, "page_id", "left_anti")
    return rows.join(broadcast_if_small(superseded_ids), "page_id", "left_anti")


def landed_records(spark: SparkSession, root: str) -> MergeSink:
    """Return the sink for records from the latest valid page per offset, with their `fields` and 1-based `position`.

    An empty page is stored as one row with a null position so that it can still supersede an older page.
    """
    return MergeSink(
        spark, f"{root}/records", _without_superseded, year_hash_partition(*PAGE_KEY)
    )


def unsound_pages(spark: SparkSession, root: str) -> AppendSink:
    return AppendSink(spark, f"{root}/unsound")


def _explode_pages(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per record (one row if empty). To keep rows small, only invalid pages retain `body`."""
    parsed = parse(pages).withColumn("body", when(~is_valid_page(), col("body")))
    return parsed.select(
        "*", posexplode_outer("records").alias("record_index", "record")
    ).drop("records")


def _select_valid_records(listed: DataFrame) -> DataFrame:
    position = (col("record_index") + 1).alias("position")
    return listed.filter(is_valid_page()).select(
        *PAGE_KEY, "page_id", position, col("record").alias("fields")
    )


def land_pages(pages: DataFrame, root: str) -> DataStreamWriter:
    """Update `landed_records` and `unsound_pages`. The highest page id takes precedence, regardless of arrival order."""
    spark = pages.sparkSession
    sink_transforms = {
        landed_records(spark, root): _select_valid_records,
        unsound_pages(spark, root): lambda listed: listed.filter(
            ~is_valid_page()
        ).select(*pages.columns),
    }
    return build_fan_out_writer(_explode_pages(pages), root, sink_transforms)


def stream_feed_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest `feed_pages` as a stream and count the stored records and non-empty fields per offset."""
    records = landed_records(
        spark, replay_as_stream(spark, data_dir, "feed_pages", land_pages, output)
    ).read()
    non_empty_count = size(F.filter(map_values("fields"), lambda value: value != ""))
    return records.groupBy(*PAGE_KEY, "page_id").agg(
        count("position").alias("record_count"),
        or_zero(F.sum(when(isnotnull("position"), non_empty_count))).alias(
            "filled_fields"
        ),
    )
