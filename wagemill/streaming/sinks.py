"""Idempotent Parquet sinks that apply each micro-batch exactly once, even if Spark redelivers it."""

from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial
from itertools import accumulate
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wagemill.errors import ConfigurationError
from wagemill.functions.money import or_zero
from wagemill.operators.frames import estimate_size_bytes, checkpoint_to_parquet
from wagemill.session import run_concurrently
from wagemill.sources.releases import ReleaseStore

# The partition layout of existing tables depends on this value.
PARTITIONS_PER_YEAR = 8
# Approximate per-task limits on rows and Parquet bytes, used to choose the number of tasks for a merge.
ROWS_PER_TASK = 250_000
BYTES_PER_TASK = 64 * 2**20

Combine = Callable[[DataFrame], DataFrame]


class BatchSink:
    """A sink that overwrites its table on each batch. The batch id is committed with the data to detect redelivery."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._releases = ReleaseStore(spark, root)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Can be passed to `foreachBatch`."""
        current_release = self._releases.latest()
        last_batch_id = current_release.manifest.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise ConfigurationError(
                f"{self._releases.root} is ahead of the stream's saved progress"
            )
        if batch_id == last_batch_id:
            # A redelivered batch must still be fully evaluated so that its state stores commit.
            batch.write.format("noop").mode("append").save()
            return
        folders = self._after(
            current_release.manifest.get("folders", {}), batch, batch_id
        )
        manifest = {
            "batch_id": batch_id,
            "schema": batch.schema.jsonValue(),
            "folders": folders,
        }
        self._releases.publish(manifest, after=current_release)

    def folders(self) -> list[str]:
        """Return the table's current data directories, for use with any Parquet reader."""
        return list(
            map(
                self._releases.path,
                self._releases.require("folders").manifest["folders"].values(),
            )
        )

    def read(self) -> DataFrame:
        schema = StructType.fromJson(
            self._releases.require("folders").manifest["schema"]
        )
        return self._spark.read.schema(schema).parquet(*self.folders())

    def _after(
        self, folders: dict[str, str], batch: DataFrame, batch_id: int
    ) -> dict[str, str]:
        folder = self._releases.new_folder()
        batch.write.parquet(self._releases.path(folder))
        return {str(batch_id): folder}


class AppendSink(BatchSink):
    """A sink that appends each batch to its table."""

    def _after(
        self, folders: dict[str, str], batch: DataFrame, batch_id: int
    ) -> dict[str, str]:
        return folders | super()._after(folders, batch, batch_id)


class MergeSink(BatchSink):
    """A sink that upserts each batch into its table, using `combine` to select the rows to keep for each key.

    `partition` must be an integer expression that depends only on the key. Only affected partitions are rewritten.
    """

    def __init__(
        self, spark: SparkSession, root: str, combine: Combine, partition: Column
    ):
        super().__init__(spark, root)
        self._combine = combine
        self._partition = partition

    def _after(
        self, folders: dict[str, str], batch: DataFrame, batch_id: int
    ) -> dict[str, str]:
        # The batch is scanned several times, so materialize it first if it comes directly from a stream.
        batch = batch if batch.inputFiles() else checkpoint_to_parquet(batch, "batch")
        row_counts, folder = self._partition_sizes(batch), self._releases.new_folder()
        if not row_counts:
            return folders
        affected_partitions = [str(part) for part in row_counts]
        reader = batch.sparkSession.read.schema(batch.schema)
        if existing_paths := [
            self._releases.path(folders[part])
            for part in affected_partitions
            if part in folders
        ]:
            existing_rows = reader.parquet(*existing_paths)
            batch, row_counts = batch.union(
                existing_rows
            ), row_counts + self._partition_sizes(existing_rows)
        file_bytes = estimate_size_bytes(
            reader.parquet(*map(unquote, batch.inputFiles()))
        )
        merged = _repartition_evenly(
            self._combine(batch).withColumn("part", self._partition),
            row_counts,
            file_bytes,
        )
        merged.write.parquet(self._releases.path(folder), partitionBy="part")
        return folders | {part: f"{folder}/part={part}" for part in affected_partitions}

    def _partition_sizes(self, rows: DataFrame) -> Counter[int]:
        return Counter(
            dict(rows.groupBy(self._partition.alias("part")).count().collect())
        )


def _repartition_evenly(
    rows: DataFrame, row_counts: Counter[int], file_bytes: int
) -> DataFrame:
    """Repartition rows evenly across tasks of bounded size, given an upper bound on the row count of each `part`.

    Table partitions are assigned consecutive ranges of row positions, and the full range is split equally among tasks.
    Large partitions span several tasks, small ones share a task, and each task boundary adds only one output file.
    """

    def lookup_by_partition(partition_values: list[int]) -> Column:
        keys, values = (
            lit(items).cast("array<long>")
            for items in (list(row_counts), partition_values)
        )
        return map_from_arrays(keys, values)[col("part")]

    *start_offsets, total_rows = accumulate(row_counts.values(), initial=0)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(parallelism, len(row_counts)),
        ceil(total_rows / ROWS_PER_TASK),
        ceil(file_bytes / BYTES_PER_TASK),
    )
    # Spark cannot hash map columns.
    row_hash = xxhash64(*(name for name, dtype in rows.dtypes if "map<" not in dtype))
    row_position = lookup_by_partition(start_offsets) + pmod(
        row_hash, lookup_by_partition(list(row_counts.values()))
    )
    return rows.repartitionById(
        num_tasks, (row_position / ceil(total_rows / num_tasks)).cast("int")
    )


def year_hash_partition(*key: str) -> Column:
    """Return a `MergeSink` partition expression that hashes `key` into `PARTITIONS_PER_YEAR` partitions per fiscal year."""
    return or_zero("fiscal_year").cast("long") * PARTITIONS_PER_YEAR + pmod(
        xxhash64(*key), lit(PARTITIONS_PER_YEAR)
    )


def build_stream_writer(
    stream: DataFrame, root: str, sink: BatchSink, mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that sends each micro-batch to `sink` and stores its checkpoint under `root`."""
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink.write)
        .option("checkpointLocation", _checkpoint_location(root))
    )


def build_fan_out_writer(
    stream: DataFrame, root: str, sink_transforms: Mapping[BatchSink, Combine]
) -> DataStreamWriter:
    """Build a writer that computes each micro-batch once, then applies each sink's transform and writes the result.

    The batch is materialized as Parquet, which is re-split by size on read and supports column pruning. Caching
    would leave a single task with all the data expanded from one compressed input split.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = checkpoint_to_parquet(batch, "batch")
        writes = [
            partial(sink.write, transform(rows), batch_id)
            for sink, transform in sink_transforms.items()
        ]
        run_concurrently(batch.sparkSession, *writes)

    return stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", _checkpoint_location(root)
    )


def _checkpoint_location(root: str) -> str:
    return f"{root}/progress"
