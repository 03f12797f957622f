"""Helpers for running vectorized Python functions on executors, over bounded-size chunks of a DataFrame.

Functions passed to these helpers return a sequence of columns in output schema order. Each column can be a list,
a NumPy array or an Arrow array.
"""

import math
import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagemill.llm.arrays import run_bounds, slices_by_size
from wagemill.session import is_local

CHUNK_BYTES = 2**19
# Per-row overhead added to the text size, so that chunks of very short texts are also bounded.
ROW_BYTES = 128


def column(name: str) -> Column:
    """Return a column reference with the name quoted, so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def num_partitions_for(total: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold `total`, with a minimum of one."""
    return max(1, math.ceil((total or 0) / partition_size))


def _make_batch_builder(
    df: DataFrame, schema: str | StructType
) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that builds a record batch with `schema` from a sequence of columns.

    In local mode, this also adds the package to the workers' `PYTHONPATH` so they can import it.
    """
    if is_local(df.sparkSession):
        env = df.sparkSession.sparkContext.environment
        project_root = str(Path(__file__).parents[2])
        paths = [
            path
            for path in env.get("PYTHONPATH", "").split(os.pathsep)
            if path not in ("", project_root)
        ]
        env["PYTHONPATH"] = os.pathsep.join([*paths, project_root])
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_arrow_array(values, dtype: pa.DataType) -> pa.Array:
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return lambda columns: pa.record_batch(
        list(map(to_arrow_array, columns, arrow_schema.types)), schema=arrow_schema
    )


def map_batches(
    df: DataFrame, schema: str | StructType, func: Callable[..., Iterator[Sequence]]
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    build_batch = _make_batch_builder(df, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    func: Callable[[pa.Table], Sequence],
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    build_batch = _make_batch_builder(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(func(group))]), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    schema: str | StructType,
    func: Callable[..., Sequence],
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `keys`. Either side of a cogroup may be empty."""
    build_batch = _make_batch_builder(left, schema)
    cogrouped = (
        left.toDF(*left.columns)
        .groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
    )
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.Table.from_batches([build_batch(func(lhs, rhs))]), schema
    )


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch],
    text_col: int | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `chunk_bytes` bytes of text. An individual text is never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch.column(text_col)).fill_null(0).to_numpy() + ROW_BYTES
        )
        yield from (
            batch[row_slice] for row_slice in slices_by_size(row_sizes, chunk_bytes)
        )


def numbered(df: DataFrame) -> DataFrame:
    """Rename columns to `c0`, `c1`, etc. to avoid collisions with temporary columns."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def build_output_schema(df: DataFrame, added_schema: str) -> StructType:
    """Return the schema of `numbered(df)`, extended with the fields in the DDL string `added_schema`."""
    return StructType([*numbered(df).schema, *StructType.fromDDL(added_schema)])


def restore_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Undo `numbered`. As with `withColumn`, an added column replaces an existing column of the same name."""
    added_cols = df.columns[len(names) :]
    original_cols = [
        col(f"c{i}").alias(name)
        for i, name in enumerate(names)
        if name.lower() not in added_cols
    ]
    return df.select(*original_cols, *added_cols)


def add_text_derived_columns(
    df: DataFrame,
    text_col: str,
    added_schema: str,
    func: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns that `func` computes from `text_col`, without a shuffle. Null text is treated as empty."""
    text_col_idx = df.columns.index(text_col)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in iter_text_chunks(batches, text_col_idx):
            yield *chunk.columns, *func(chunk.column(text_col_idx).fill_null(""))

    return restore_column_names(
        map_batches(
            numbered(df), build_output_schema(df, added_schema), process_batches
        ),
        df.columns,
    )


def pack(keys: np.ndarray, *columns: np.ndarray) -> list:
    """Group records into one row of list columns per key, which greatly reduces shuffle size and time."""
    order = np.argsort(keys, kind="stable")
    bounds = run_bounds(keys[order])
    return [
        keys[order[bounds[:-1]]],
        *(pa.ListArray.from_arrays(bounds, values[order]) for values in columns),
    ]


def unpack_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten the named list columns of a packed table into one NumPy array each."""
    return [pc.list_flatten(table[name]).to_numpy() for name in names]
