"""DataFrame helpers for checkpointing, size estimation and broadcast joins."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    inline,
    lit,
    octet_length,
    struct,
)

from wagemill.session import new_scratch_path, get_checkpoint_dir

BROADCAST_LIMIT_BYTES = 32 * 2**20
# Assumed ratio of a table's in-memory size to the size of its Parquet files.
_DECOMPRESSION_FACTOR = 10


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(rows: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    return checkpoint(rows.observe(observation, *metrics)), observation.get


def checkpoint_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet so that reads of a wide DataFrame benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that gives an upper bound on in-memory size, assuming numeric and string columns."""
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    return coalesce(
        F.sum(sum(string_sizes, lit(24 * len(rows.columns)))), lit(0)
    ).alias("bytes")


def broadcast_if_within_limit(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the limit. Larger DataFrames fall back to a shuffle join."""
    return broadcast(rows) if size_bytes <= BROADCAST_LIMIT_BYTES else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and measure one side of a join, and broadcast it if small to avoid shuffling the other side."""
    rows, metrics = checkpoint_and_measure(rows, size_in_bytes(rows))
    return broadcast_if_within_limit(rows, metrics["bytes"])


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a stored table, this is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_stored_small(table: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but estimate the size from the table's files without running a job."""
    return broadcast_if_within_limit(
        table, estimate_size_bytes(table) * _DECOMPRESSION_FACTOR
    )


def computed_once(rows: DataFrame) -> DataFrame:
    """Insert a single-row generator as an optimization barrier, so expensive upstream columns are evaluated once.

    This stops Catalyst from inlining their expressions into downstream filters and puts their generated code in
    a separate method. If fused with later steps, that method would exceed the JVM's size limit for JIT compilation.
    """
    return rows.select(inline(array(struct("*"))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
