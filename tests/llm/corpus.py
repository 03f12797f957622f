"""Helpers for building small test corpora. All text is synthetic."""

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagemill.equivalent_sql import equivalent_sql

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
TEXT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "a\x00b \x1c c d e 😀 İÉß",
    "x" * 200_000,
    "la " * 30_000,
]


def table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(CORPUS_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows, schema: str = TEXT_SCHEMA) -> DataFrame:
    return spark.createDataFrame(table(schema, rows))


def write_corpus(output_dir: Path, **tables) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in CORPUS_SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns that each hold their own name, plus a map column with a dot in its name."""
    return df.withColumns(
        {name: lit(name) for name in names} | {"odd.name": create_map(lit("k"), lit(1))}
    )


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for view in CORPUS_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return sorted(connection.sql(equivalent_sql(query_name)).fetchall())


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(rng: Random, n_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sta",
        "é",
        "ven",
        "to",
        "pi",
        "dor",
        "el",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the lowest id in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
