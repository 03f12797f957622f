"""Test that streaming jobs handle restarts, replayed batches and out-of-order data."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, concat, length, sha2, spark_partition_id

from tests.support import (
    assert_same_rows,
    create_df,
    page,
    read_rows,
    collect_sorted_rows,
    settings_changed,
    without_broadcasts,
    write_table,
)
from wagemill.errors import ConfigurationError
from wagemill.sources.releases import ReleaseStore
from wagemill.sources.tables import read_warehouse
from wagemill.streaming import facts, landing, records, sinks
from wagemill.streaming.replay import (
    run_available_now,
    read_file_stream,
    replay_as_stream,
)
from wagemill.streaming.sinks import BatchSink, MergeSink

ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STREAMS = {
    landing.land_pages: ("feed_pages", [landing.landed_records, landing.unsound_pages]),
    records.append_distinct: ("raw_pay", [records.clean_records]),
    records.merge_facts: ("raw_pay", [records.merged_facts, records.refused_records]),
    records.watch_quality: ("raw_pay", [records.daily_counts]),
    facts.keep_totals: ("compensation", [facts.department_summary]),
    facts.raise_alerts: ("compensation", [facts.outlier_alerts]),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_restarted_after_crash_matches_single_batch_output(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    table, sink_factories = STREAMS[job]
    if table == "compensation":
        job = partial(job, warehouse=read_warehouse(spark, awkward_dir))
    rows = read_rows(awkward_dir, table)
    original_write = BatchSink.write

    def ingest_batch(root, name, batch_rows):
        write_table(root / "inbox" / f"{name}.parquet", table, batch_rows)
        run_available_now(
            job(read_file_stream(spark, str(root / "inbox"), table), str(root))
        )

    def write_then_crash(self, batch, batch_id):
        original_write(self, batch, batch_id)
        raise OSError("made-up crash before Spark saves its progress")

    single_batch_dir = tmp_path / "whole"
    multi_batch_dir = tmp_path / "parts"
    ingest_batch(single_batch_dir, "all", rows)
    with settings_changed(
        spark, {"spark.sql.streaming.stateStore.providerClass": ROCKS_DB}
    ):
        ingest_batch(multi_batch_dir, "first", rows[2::3])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchSink, "write", write_then_crash)
            ingest_batch(multi_batch_dir, "second", rows[1::3])
        ingest_batch(multi_batch_dir, "third", rows[::3])
    for make_sink in sink_factories:
        expected = make_sink(spark, str(single_batch_dir)).read().collect()
        assert expected
        assert_same_rows(
            make_sink(spark, str(multi_batch_dir)).read().collect(), expected
        )


def test_merge_sink_keeps_one_row_per_key_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF("key", "total")

    def write_and_read_back(batch_id: int, *keys: str) -> list[tuple]:
        sink.write(
            create_df(spark, "key string, total bigint", [(key, 1) for key in keys]),
            batch_id,
        )
        rows = [
            row
            for folder in sink.folders()
            for row in pq.read_table(folder).to_pylist()
        ]
        return sorted((row["key"], row["total"]) for row in rows)

    sink = MergeSink(spark, str(tmp_path), sum_by_key, length("key"))
    assert write_and_read_back(0) == collect_sorted_rows(sink.read()) == []
    assert (
        write_and_read_back(1, "a", "a", "bb")
        == write_and_read_back(1, "a", "a", "bb")
        == [("a", 2), ("bb", 1)]
    )
    previous_folders = set(sink.folders())
    assert (
        write_and_read_back(2, "a", "c")
        == collect_sorted_rows(sink.read())
        == [("a", 3), ("bb", 1), ("c", 1)]
    )
    assert len(previous_folders & set(sink.folders())) == 1
    with pytest.raises(ConfigurationError, match="ahead"):
        sink.write(create_df(spark, "key string, total bigint", []), 0)


def _get_file_row_counts(sink: BatchSink) -> list[int]:
    return [
        pq.read_metadata(file).num_rows
        for folder in sink.folders()
        for file in Path(folder).glob("*.parquet")
    ]


def test_merge_sink_bounds_rows_per_task_as_partition_grows(spark, tmp_path):
    sink = MergeSink(
        spark, str(tmp_path), lambda df: df, (col("id") % 1000 == 0).cast("int")
    )
    for batch_id, total_rows in enumerate([600_000, 1_200_000]):
        sink.write(
            spark.range(total_rows - 600_000, total_rows, numPartitions=1), batch_id
        )
        assert max(_get_file_row_counts(sink)) <= 250_000
        assert (
            sum(_get_file_row_counts(sink))
            == sink.read().distinct().count()
            == total_rows
        )


def test_merge_sink_splits_wide_rows_across_tasks_by_byte_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "BYTES_PER_TASK", 2**16)
    text = concat(*(sha2((col("id") * 8 + i).cast("string"), 512) for i in range(8)))
    sink = MergeSink(spark, str(tmp_path / "wide rows"), lambda df: df, length("text"))
    sink.write(spark.range(500, numPartitions=1).withColumn("text", text), 0)
    assert (
        sum(_get_file_row_counts(sink)) == 500 and max(_get_file_row_counts(sink)) < 125
    )


def test_records_parsed_from_one_input_split_are_read_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    pages = [
        page(n, [{"Name": f"Person {n}-{row}"} for row in range(1000)], skip=1000 * n)
        for n in range(20)
    ]
    write_table(
        tmp_path / "inbox" / "all.parquet",
        "feed_pages",
        [*pages, page(20, "busy", status=503)],
    )
    original_merge = landing._without_superseded
    partition_sizes = []

    def merge_spy(df):
        partition_sizes.extend(
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_merge(df)

    monkeypatch.setattr(landing, "_without_superseded", merge_spy)
    with settings_changed(
        spark,
        {"spark.sql.files.maxPartitionBytes": "32k", "parquet.block.size": "32768"},
    ):
        run_available_now(
            landing.land_pages(
                read_file_stream(spark, str(tmp_path / "inbox"), "feed_pages"),
                str(tmp_path),
            )
        )
    assert (
        sum(partition_sizes)
        == landing.landed_records(spark, str(tmp_path)).read().count()
        == 20_000
    )
    assert max(partition_sizes) < 10_000
    assert collect_sorted_rows(
        landing.unsound_pages(spark, str(tmp_path)).read(), "page_id", "body"
    ) == [(20, "busy")]


@pytest.mark.parametrize("files", [1, 7])
def test_replay_processes_each_row_exactly_once_across_multiple_batches(
    spark, tiny_dir, tmp_path, files
):
    rows = read_rows(tiny_dir, "raw_pay")
    for file_index in range(files):
        write_table(
            tmp_path / "raw_pay.parquet" / f"{file_index}.parquet",
            "raw_pay",
            rows[file_index::files],
        )
    root = replay_as_stream(spark, str(tmp_path), "raw_pay", records.watch_quality)
    replay_as_stream(spark, str(tmp_path), "raw_pay", records.watch_quality, root)
    assert ReleaseStore(spark, f"{root}/daily_counts").require().number == 3
    assert sum(
        row.row_count for row in records.daily_counts(spark, root).read().collect()
    ) == len(rows)


@pytest.mark.parametrize("job", [facts.keep_totals, facts.raise_alerts])
def test_join_with_bucketed_employees_shuffles_only_micro_batch(
    spark, tiny_dir, tmp_path, capsys, job
):
    write_table(
        tmp_path / "inbox" / "all.parquet",
        "compensation",
        read_rows(tiny_dir, "compensation"),
    )
    with without_broadcasts(spark):
        stream_df = read_file_stream(spark, str(tmp_path / "inbox"), "compensation")
        query = (
            job(stream_df, str(tmp_path), read_warehouse(spark, tiny_dir))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"Exchange hashpartitioning\(employee_id", plan)) == 1
        and "Bucketed: true" in plan
    )
