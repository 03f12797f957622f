"""Test paginated feed ingestion from download to landed files. All responses and URLs are synthetic."""

import io
import json
import urllib.error
from urllib.parse import parse_qs, urlparse

import pytest

from tests.support import (
    read_csv_rows,
    create_df,
    page,
    collect_sorted_rows,
    settings_changed,
    write_tables,
)
from wagemill.errors import IncompleteFeedError
from wagemill.plans.etl.extract import extract, extract_feed_to_raw, read_landed
from wagemill.sources.download import download_pages, http_get
from wagemill.sources.feed import assess, parse, compute_scan_status
from wagemill.sources.releases import ReleaseStore

RECORD_COUNTS = {
    "{}": 0,
    ' {"value" : null}\n': 0,
    '{"value":[]}': 0,
    '{"meta":{"value":[[1]]},"value":[{},{"a":null}]}': 2,
    '{"value":[{"a":"{\\"looks\\":[\\"nested\\"]}","b":"[x"}]}': 1,
    json.dumps({"value": [{}] * 1000}): 1000,
}
INVALID_BODIES = [
    *[
        None,
        "",
        "null",
        "[]",
        '[{"value":[]}]',
        "7",
        "<html>",
        '{"value":[]} trailing',
        '{"value":[]}}',
    ],
    *[
        '{"value":[{"a":1}]',
        '{"value":[{"a":1},]}',
        "{'value':[]}",
        '{"value":[{"a":NaN}]}',
        '{"value":[{"a":01}]}',
    ],
    *[
        '{"value":""}',
        '{"value":"[]"}',
        '{"value":{"a":1}}',
        '{"value":[1]}',
        '{"value":[null]}',
        '{"value":["{}"]}',
    ],
    *[
        '{"value":[{"a":[]}]}',
        '{"value":[{"a":{"b":1}}]}',
        json.dumps({"value": [{}] * 1001}),
    ],
    *[
        '{"value":[{12 :2}]}',
        '{"value":[{"a":1.}]}',
        '{"value":[{"a":-}]}',
        '{"value":5}',
    ],
]


@pytest.mark.parametrize("examine", [assess, parse])
def test_only_lists_of_flat_records_are_valid(spark, examine):
    expected = RECORD_COUNTS | dict.fromkeys(INVALID_BODIES)
    pages_df = create_df(
        spark,
        "feed_pages",
        [page(page_id, body) for page_id, body in enumerate(expected)],
    )
    assert (
        dict(collect_sorted_rows(examine(pages_df), "body", "record_count")) == expected
    )


def test_extract_preserves_raw_values_and_unusual_keys(spark, tmp_path):
    body = (
        r'{"value":[{"Pay":12345678.90,"PAY":-1E+3,"pay ":true,"":"x 1 \" 2 \\","a.b\n":" \u00e9\r\n",'
        r'"_src_row":0,"_corrupt_record":1,"fiscal_year":1999,"none":null,"blank":""}]}'
    )
    raw_df = extract_feed_to_raw(
        spark, write_tables(tmp_path, feed_pages=[page(1, body)])
    )
    assert dict(collect_sorted_rows(raw_df, "source_header", "field_value")) == {
        "Pay": "12345678.90",
        "PAY": "-1E+3",
        "pay ": "true",
        "": 'x 1 " 2 \\',
        "a.b\n": " é\r\n",
        "_src_row": "0",
        "_corrupt_record": "1",
    }


def test_extract_numbers_records_reports_failures_and_replaces_earlier_runs(
    spark, tmp_path
):
    def make_records(*names):
        return [{"Name": name} for name in names]

    pages = [
        page(1, make_records("d"), year=2022),
        page(2, make_records("c"), resource=2**50),
        page(3, make_records("a", "b"), resource=-5),
        page(4, make_records(*"x" * 1000), resource=7),
    ]
    assert extract(create_df(spark, "feed_pages", pages), str(tmp_path)) == {
        "fetched": 4,
        "failed_resources": 1,
    }
    lines_df = read_landed(spark, str(tmp_path)).lines
    assert collect_sorted_rows(lines_df, "src_row", "fields") == [
        (1, ["a"]),
        (2, ["b"]),
        (3, ["c"]),
        (4, ["d"]),
    ]

    manifest = ReleaseStore(spark, str(tmp_path)).require().manifest
    failure = dict(zip(*read_csv_rows(tmp_path / manifest["failed_scans"])))
    assert (failure["resource_id"], failure["resume_skip"]) == ("7", "1000")
    assert read_csv_rows(tmp_path / manifest["files"][1]["path"])[0][:2] == [
        "Name",
        "fiscal_year",
    ]

    extract(create_df(spark, "feed_pages", pages[:1]), str(tmp_path), strict=True)
    with pytest.raises(IncompleteFeedError, match="2021: 1"):
        extract(create_df(spark, "feed_pages", pages), str(tmp_path), strict=True)
    assert collect_sorted_rows(
        read_landed(spark, str(tmp_path)).lines, "fiscal_year", "fields"
    ) == [(2022, ["d"])]


def test_download_fetches_every_record_once_and_resumes_after_failure(spark, tmp_path):
    rate_limit_marker = tmp_path / "refused"

    def fake_fetch(url: str):
        parsed_url = urlparse(url)
        size = int(parsed_url.path[1:])
        query = parse_qs(parsed_url.query)
        skip = int(query["$skip"][0])
        top = int(query["$top"][0])
        if (size, skip) == (7500, 4000) and not rate_limit_marker.exists():
            rate_limit_marker.touch()
            return 429, "Too Many Requests"
        return 200, json.dumps(
            {"value": [{"n": i} for i in range(size)[skip : skip + top]]}
        )

    sizes = [0, 999, 1000, 1001, 7500]
    resources = [(2021, size, f"https://feed.invalid/{size}") for size in sizes]
    resources_df = create_df(
        spark, "fiscal_year int, resource_id bigint, url string", resources
    )
    pages_df = download_pages(resources_df, lanes=3, fetch=fake_fetch)
    assert collect_sorted_rows(
        compute_scan_status(assess(pages_df)), "records_read", "status"
    ) == [(size, "complete") for size in sizes]
    assert pages_df.select("page_id").distinct().count() == pages_df.count()
    assert pages_df.filter("http_status = 429").count() == 1

    extract(pages_df, str(tmp_path / "raw"))
    landed_rows = collect_sorted_rows(
        read_landed(spark, str(tmp_path / "raw")).lines, "src_row", "fields"
    )
    assert [int(fields[0]) for _, fields in landed_rows] == [
        i for size in sizes for i in range(size)
    ]


def test_download_makes_one_request_per_small_resource_and_repartitions_for_parsing(
    spark,
):
    resources = [
        (2021, resource_id, f"https://feed.invalid/{resource_id}")
        for resource_id in range(50)
    ]
    resources_df = create_df(
        spark, "fiscal_year int, resource_id bigint, url string", resources
    )
    with settings_changed(spark, {"spark.sql.shuffle.partitions": "24"}):
        pages_df = download_pages(
            resources_df, fetch=lambda url: (200, '{"value":[{"n":1}]}')
        )
    assert pages_df.count() == len(resources) and pages_df.rdd.getNumPartitions() == 24


@pytest.mark.parametrize(
    "outcome, expected",
    [
        (b"\xef\xbb\xbf{}", (200, "{}")),
        (
            urllib.error.HTTPError(
                "https://feed.invalid", 503, "Unavailable", {}, None
            ),
            (503, "Unavailable"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_errors_as_responses(monkeypatch, outcome, expected):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return FakeResponse(outcome)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert http_get("https://feed.invalid") == expected
