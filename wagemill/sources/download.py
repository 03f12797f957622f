"""Download a paginated OData feed on the executors into a DataFrame with the `feed_pages` schema."""

import http.client
import itertools
import json
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from wagemill.functions.json_page import PAGE_SIZE
from wagemill.operators.frames import checkpoint
from wagemill.schema import TABLE_SCHEMAS
from wagemill.session import get_shuffle_partitions
from wagemill.sources.feed import RESOURCE_KEY, assess, compute_scan_status

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 60
# Caps concurrent requests regardless of cluster size, unless `lanes` is set higher.
MAX_CONNECTIONS = 16

Fetch = Callable[[str], tuple[int | None, str | None]]

_RESPONSE_SCHEMA = TABLE_SCHEMAS["feed_pages"].removeprefix("page_id bigint, ")


def build_page_url(resource_url: str, offset: int) -> str:
    return f"{resource_url}{'&' if '?' in resource_url else '?'}$format=json&$top={PAGE_SIZE}&$skip={offset}"


def http_get(url: str) -> tuple[int | None, str | None]:
    """Return the response status and body, or `(None, None)` on a timeout, connection error or unreadable response."""
    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode("utf-8-sig")
    except urllib.error.HTTPError as error:
        return error.code, str(error.reason)
    except (OSError, http.client.HTTPException, UnicodeDecodeError):
        return None, None


def _is_full_page(status: int | None, body: str | None) -> bool:
    try:
        return status == 200 and len(json.loads(body)["value"]) == PAGE_SIZE
    except (ValueError, TypeError, KeyError):
        return False


def _fetch_pages(
    resources_df: DataFrame, lanes: int, first_page_id: int, fetch: Fetch
) -> DataFrame:
    """Paginate each resource from its `resume_skip` offset, or fetch only the first page if the offset is 0.

    Responses are checkpointed so that downstream actions do not repeat the requests.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for year, resource_id, url, first_offset in batch.itertuples(index=False):
                for offset in itertools.count(first_offset, lanes * PAGE_SIZE):
                    status, body = fetch(build_page_url(url, offset))
                    yield pd.DataFrame(
                        [(year, resource_id, offset, datetime.now(UTC), status, body)]
                    )
                    if offset == 0 or not _is_full_page(status, body):
                        break

    resume_offset = col("resume_skip")
    last_start_offset = when(resume_offset == 0, 0).otherwise(
        resume_offset + (lanes - 1) * PAGE_SIZE
    )
    requests_df = resources_df.select(
        *RESOURCE_KEY,
        "url",
        explode(sequence(resume_offset, last_start_offset, lit(PAGE_SIZE))),
    )
    responses_df = requests_df.repartition(max(lanes, MAX_CONNECTIONS)).mapInPandas(
        fetch_partition, _RESPONSE_SCHEMA
    )
    pages_df = checkpoint(
        responses_df.select(
            (monotonically_increasing_id() + first_page_id).alias("page_id"), "*"
        )
    )
    # Request concurrency is capped, so repartition to parse at full parallelism.
    return pages_df.repartition(
        get_shuffle_partitions(resources_df.sparkSession), "page_id"
    )


def download_pages(
    resources_df: DataFrame,
    lanes: int = 8,
    max_retries: int = 2,
    fetch: Fetch = http_get,
) -> DataFrame:
    """Fetch the pages of each resource, given as a row of `fiscal_year`, `resource_id` and `url`.

    Most resources fit in one page and need one request. For the rest, the page count is unknown until a partial page
    arrives, so `lanes` parallel tasks each fetch every `lanes`-th page until one is not full. Failures are recorded
    as rows rather than raised, and a failed scan resumes from its first missing page up to `max_retries` times.
    """
    pages_df = _fetch_pages(
        resources_df.withColumn("resume_skip", lit(0)), lanes, 1, fetch
    )
    for retries_left in range(max_retries, -1, -1):
        can_resume = col("resume_skip") >= (0 if retries_left else PAGE_SIZE)
        incomplete_df = checkpoint(
            compute_scan_status(assess(pages_df)).where(can_resume)
        )
        if incomplete_df.isEmpty():
            break
        next_page_id = pages_df.select(F.max("page_id") + 1).first()[0]
        pages_df = pages_df.unionByName(
            _fetch_pages(
                resources_df.join(incomplete_df, list(RESOURCE_KEY)),
                lanes,
                next_page_id,
                fetch,
            )
        )
    return pages_df
