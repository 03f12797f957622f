"""Validate and deduplicate raw responses from the paginated feed, and determine which scans are complete."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_if,
    expr,
    lit,
    map_keys,
    max_by,
    min_by,
    pmod,
    posexplode,
    transform,
    when,
)

from wagemill.functions.json_page import (
    PAGE_SIZE,
    parse_page_records,
    quote_json_numbers,
)
from wagemill.functions.money import or_zero
from wagemill.operators.frames import computed_once
from wagemill.operators.ranking import ID_BLOCKS, with_running_total

RESOURCE_KEY = ("fiscal_year", "resource_id")
PAGE_KEY = (*RESOURCE_KEY, "page_skip")


def assess(pages: DataFrame) -> DataFrame:
    """Add `record_keys` and `record_count`, which are null unless the response is a valid page."""
    record_keys = transform(
        parse_page_records(col("http_status"), col("body")), map_keys
    ).alias("record_keys")
    return computed_once(pages.select("*", record_keys)).withColumn(
        "record_count", array_size("record_keys")
    )


def parse(pages: DataFrame) -> DataFrame:
    """Like `assess`, but add the parsed `records`, preserving their values exactly as written."""
    records = parse_page_records(
        col("http_status"), quote_json_numbers(col("body"))
    ).alias("records")
    return computed_once(pages.select("*", records)).withColumn(
        "record_count", array_size("records")
    )


def is_valid_page() -> Column:
    return col("record_count").isNotNull()


def _is_valid_offset() -> Column:
    return (col("page_skip") >= 0) & (pmod("page_skip", lit(PAGE_SIZE)) == 0)


def compute_scan_status(assessed_df: DataFrame) -> DataFrame:
    """Report whether each resource has contiguous pages from offset 0 to a partial page, and if not, where to resume.

    The latest valid response is used for each offset. Every response also emits placeholder rows for offset 0
    and the next offset, so a gap appears as a row without a page. The scan ends at the lowest offset without
    a full page, which takes two aggregations and avoids a sequential pass over a large resource.
    """
    offset = col("page_skip")
    is_full = col("record_count") == PAGE_SIZE
    offsets = posexplode(array(offset, lit(0), offset + PAGE_SIZE)).alias(
        "announced", "page_skip"
    )
    is_response = col("announced") == 0
    offset_stats_df = (
        assessed_df.select(*RESOURCE_KEY, "page_id", "record_count", offsets)
        .groupBy(*PAGE_KEY)
        .agg(
            count_if(is_response).alias("responses"),
            count_if(is_response & ~is_valid_page()).alias("unsound"),
            max_by(
                "record_count", when(is_response & is_valid_page(), col("page_id"))
            ).alias("record_count"),
        )
    )
    candidate_end_offset = when(
        _is_valid_offset() & ~(is_valid_page() & is_full), offset
    )
    scan_stats_df = offset_stats_df.groupBy(*RESOURCE_KEY).agg(
        F.sum("responses").alias("responses"),
        F.sum("unsound").alias("unsound"),
        F.min(candidate_end_offset).alias("page_skip"),
        min_by("record_count", candidate_end_offset).alias("record_count"),
    )
    return scan_stats_df.select(
        *RESOURCE_KEY,
        "responses",
        "unsound",
        when(is_valid_page(), "complete").otherwise("failed").alias("status"),
        (expr(f"page_skip DIV {PAGE_SIZE}") + is_valid_page().cast("long")).alias(
            "pages_read"
        ),
        (offset + or_zero("record_count")).alias("records_read"),
        when(~is_valid_page(), offset).alias("resume_skip"),
    )


def get_complete_scan_pages(assessed_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Return `page_id` and `records_before` (record offset within the year) for non-empty pages of complete scans."""
    complete_df = status_df.filter(col("status") == "complete").select(
        *RESOURCE_KEY, "records_read"
    )
    resources_df = with_running_total(
        complete_df, ["fiscal_year"], col("resource_id"), "records_read", ID_BLOCKS
    )
    latest_pages_df = (
        assessed_df.filter(is_valid_page() & _is_valid_offset())
        .groupBy(*PAGE_KEY)
        .agg(F.max("page_id").alias("page_id"))
    )
    return (
        latest_pages_df.join(resources_df, list(RESOURCE_KEY))
        .filter(col("page_skip") < col("records_read"))
        .select("page_id", (col("below") + col("page_skip")).alias("records_before"))
    )
