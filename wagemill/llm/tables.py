"""Helpers for reading corpus tables and locating tokenizer files.

A corpus directory contains `documents` (doc_id, text), `labels` (doc_id, quality), `embeddings` (vec_id, embedding,
label) and `conversations` (conv_id, turn, role, text), or the subset its jobs need. Tables may have extra columns.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from wagemill.errors import ConfigurationError


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `text` for all documents, repartitioning if there are fewer partitions than cores."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(n_cores, "doc_id")
        if docs.rdd.getNumPartitions() < n_cores
        else docs
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
