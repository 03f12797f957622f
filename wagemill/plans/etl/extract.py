"""Extract: land the feed's fully scanned resources as one raw CSV folder per fiscal year."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    flatten,
    get,
    lit,
    map_keys,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from wagemill.errors import HeaderError, IncompleteFeedError
from wagemill.functions.money import or_zero
from wagemill.operators.frames import (
    broadcast_if_small,
    checkpoint,
    checkpoint_to_parquet,
    union_all,
)
from wagemill.session import run_concurrently, new_scratch_path
from wagemill.sources.csv_files import (
    as_field_array,
    read_written_csv,
    text_schema,
    write_csv,
)
from wagemill.sources.feed import (
    PAGE_KEY,
    parse,
    compute_scan_status,
    get_complete_scan_pages,
)
from wagemill.sources.headers import MAX_HEADERS
from wagemill.sources.raw import RawYears
from wagemill.sources.releases import ReleaseStore
from wagemill.sources.tables import read_for_parsing

log = logging.getLogger(__name__)

# Metadata columns appended after the source columns in a landed file: the year and the record's source position.
_METADATA_SCHEMA = (
    StructType()
    .add("fiscal_year", "integer")
    .add("_resource_id", "long")
    .add("_record_no", "long")
    .add("_src_row", "long")
)


def extract(pages: DataFrame, root: str, strict: bool = False) -> dict:
    """Land the feed's records under `root`, replacing the previous release, and return the counts.

    Records are numbered by year, resource and position. A resource with a missing page is skipped and
    listed in the release's `failed_scans` folder with its resume offset. With `strict`, it raises
    `IncompleteFeedError` instead, so an outage cannot replace complete data with partial data.
    """
    releases = ReleaseStore(pages.sparkSession, root)
    previous_release = releases.latest()
    folder = releases.new_folder()

    keys = array_distinct(flatten(transform("records", map_keys))).alias("keys")
    parsed = checkpoint_to_parquet(
        parse(pages).select("page_id", *PAGE_KEY, "record_count", keys, "records"),
        "pages",
    )
    scan_status = checkpoint(compute_scan_status(parsed))
    complete_pages, year_counts = run_concurrently(
        pages.sparkSession,
        lambda: broadcast_if_small(get_complete_scan_pages(parsed, scan_status)),
        lambda: _yearly_counts(scan_status).collect(),
    )
    failures_by_year = {
        row.fiscal_year: row.failed for row in sorted(year_counts) if row.failed
    }
    if strict and failures_by_year:
        raise IncompleteFeedError(
            f"Resources with missing pages, by fiscal year: {failures_by_year}"
        )
    headers = _headers_by_year(parsed.join(complete_pages, "page_id"))

    failed_scans = scan_status.filter(col("status") == "failed")
    write_tasks = [
        partial(write_csv, failed_scans, releases.path(f"{folder}/failed_scans"))
    ]
    files, fetched_count = [], 0
    for year, record_count, _ in sorted(year_counts):
        path = f"{folder}/compensation_{year}"
        files.append({"fiscal_year": year, "path": path, "headers": headers[year]})
        year_pages = parsed.filter(col("fiscal_year") == year).join(
            complete_pages, "page_id"
        )
        write_tasks.append(
            partial(
                write_csv,
                _to_file_rows(year_pages, headers[year], fetched_count),
                releases.path(path),
            )
        )
        fetched_count += record_count
    run_concurrently(pages.sparkSession, *write_tasks)

    report = {
        "fetched": fetched_count,
        "failed_resources": sum(failures_by_year.values()),
    }
    releases.publish(
        {"files": files, "failed_scans": f"{folder}/failed_scans", "report": report},
        previous_release,
    )
    log.log(
        logging.WARNING if failures_by_year else logging.INFO,
        "Extracted to %s: %s",
        root,
        report,
    )
    return report


def _yearly_counts(scan_status: DataFrame) -> DataFrame:
    is_complete = col("status") == "complete"
    return scan_status.groupBy("fiscal_year").agg(
        or_zero(F.sum(when(is_complete, col("records_read")))).alias("records"),
        count_if(~is_complete).alias("failed"),
    )


def _headers_by_year(pages: DataFrame) -> dict[int, list[str]]:
    """Return each year's record keys in first-seen order, excluding `fiscal_year`, which the page's year overrides."""
    header_rows = (
        pages.select(
            "fiscal_year", "records_before", posexplode("keys").alias("place", "header")
        )
        .filter(col("header") != "fiscal_year")
        .groupBy("fiscal_year", "header")
        .agg(F.min(struct("records_before", "place")).alias("first_seen"))
        .orderBy("first_seen")
        .take(MAX_HEADERS + 1)
    )
    if len(header_rows) > MAX_HEADERS:
        raise HeaderError(f"The feed has more than {MAX_HEADERS} distinct keys")
    headers = defaultdict(list)
    for row in header_rows:
        headers[row.fiscal_year].append(row.header)
    return headers


def _to_file_rows(
    pages: DataFrame, headers: Sequence[str], row_offset: int
) -> DataFrame:
    records = pages.select("*", posexplode("records").alias("place", "record"))
    return records.select(
        *(try_element_at("record", lit(header)) for header in headers),
        "fiscal_year",
        "resource_id",
        col("page_skip") + col("place") + 1,
        col("records_before") + col("place") + (row_offset + 1),
    ).toDF(*_file_schema(headers).names)


def _file_schema(headers: Sequence[str]) -> StructType:
    return StructType(
        [*text_schema(headers, reserved=_METADATA_SCHEMA.names), *_METADATA_SCHEMA]
    )


def read_landed(spark: SparkSession, root: str) -> RawYears:
    """Read the output of the last successful `extract`. Rows also include `resource_id` and `record_no`."""
    releases = ReleaseStore(spark, root)
    files = releases.require("files").manifest["files"]
    year_dfs = [
        read_written_csv(
            spark, releases.path(file["path"]), _file_schema(file["headers"])
        )
        for file in files
    ]
    metadata_cols = [name.removeprefix("_") for name in _METADATA_SCHEMA.names]
    lines = union_all(
        as_field_array(df, len(df.columns) - len(metadata_cols), *metadata_cols)
        for df in year_dfs or [spark.createDataFrame([], _METADATA_SCHEMA)]
    )
    headers = {file["fiscal_year"]: file["headers"] for file in files}
    return RawYears(headers, lines.withColumn("well_formed", lit(True)))


def extract_feed_to_raw(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land `feed_pages` as raw CSV and return one row per non-empty field of the landed records."""
    output = output or new_scratch_path(spark, "raw")
    extract(read_for_parsing(spark, data_dir, "feed_pages"), output)
    landed = read_landed(spark, output)
    header_cases = (
        when(col("fiscal_year") == year, lit(names))
        for year, names in landed.headers.items()
    )
    headers = coalesce(*header_cases, lit(None).cast("array<string>"))
    record_key = ("fiscal_year", "resource_id", "record_no")
    return (
        landed.lines.select(
            *record_key, posexplode("fields").alias("place", "field_value")
        )
        .filter(col("field_value") != "")
        .select(
            *record_key, get(headers, "place").alias("source_header"), "field_value"
        )
    )
