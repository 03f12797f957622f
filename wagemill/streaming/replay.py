"""Read incoming Parquet files as a stream, and replay stored tables as streams for backfills."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wagemill.schema import TABLE_SCHEMAS
from wagemill.session import new_scratch_path
from wagemill.sources.releases import write_once
from wagemill.sources.tables import read_table

REPLAY_BATCHES = 3

StreamJob = Callable[[DataFrame, str], DataStreamWriter]


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the declared schema of `table`."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop. A rerun resumes from the job's checkpoint."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: StreamJob,
    root: str | None = None,
) -> str:
    """Run a streaming job over an entire stored table in several micro-batches and return the job's root directory.

    Pass the root of an interrupted replay to resume it. The file source batches whole files, so a table with
    enough files is read in place, while one with too few is first repartitioned into a staging copy.
    """
    root = root or new_scratch_path(spark, f"{table}-stream")
    input_dir = f"{data_dir}/{table}.parquet"
    source = read_table(spark, data_dir, table)
    if len(source.inputFiles()) < REPLAY_BATCHES:
        tasks_per_batch = max(
            spark.sparkContext.defaultParallelism, source.rdd.getNumPartitions()
        )
        input_dir = write_once(
            source.repartition(REPLAY_BATCHES * tasks_per_batch, source.columns[0]),
            f"{root}/inbox",
        )
        source = spark.read.schema(source.schema).parquet(input_dir)
    run_available_now(
        job(
            read_file_stream(
                spark, input_dir, table, ceil(len(source.inputFiles()) / REPLAY_BATCHES)
            ),
            root,
        )
    )
    return root
