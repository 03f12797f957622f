"""From raw documents to packed training sequences, in five stages of `wagemill.llm`.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last preserve their
input columns, passing extra columns through unchanged regardless of name. Empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from wagemill.llm import minhash, pii, quality, queries, substrings
from wagemill.llm.tables import read_corpus_table
from wagemill.session import new_scratch_path, start_session

REPEAT_WINDOW_WORDS = substrings.WINDOW_WORDS


def _temp_column_names(docs: DataFrame) -> list[str]:
    """Return column names with pass-through columns aliased to avoid collisions with columns an operator adds."""
    core_columns = ("doc_id", "text", "n_chars")
    return [
        name if name in core_columns else f"carried_{position}"
        for position, name in enumerate(docs.columns)
    ]


def _with_temp_column_names(docs: DataFrame) -> DataFrame:
    return docs.toDF(*_temp_column_names(docs))


def _restore_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    return result_df.select(*_temp_column_names(docs)).toDF(*docs.columns)


def _replace_text(df: DataFrame, is_changed: Column, new_text_col: str) -> DataFrame:
    """Update `text` and `n_chars` from `new_text_col` for rows where `is_changed` is true."""
    updates = {"text": col(new_text_col), "n_chars": length(new_text_col)}
    return df.withColumns(
        {
            name: when(is_changed, new_value).otherwise(col(name))
            for name, new_value in updates.items()
            if name in df.columns
        }
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty, and duplicate rows get the same result. If there are no labels, all rows are kept.
    """
    model = quality.fit_quality_model(docs, queries.training_labels(spark, sf_dir))
    return _restore_columns(
        docs,
        quality.score_quality(_with_temp_column_names(docs), model).filter(
            col("score") >= queries.MIN_QUALITY
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents that share 80% of their five-word shingles.

    Identical rows are deduplicated. Rows with no words or a null id are not clustered and are always kept.
    """
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage of at least `REPEAT_WINDOW_WORDS` words.

    Documents whose words are all removed are dropped. Rows with nothing to remove, including null and empty texts,
    are unchanged. Duplicate rows get the same result.
    """
    deduped_df = substrings.remove_repeated_passages(
        _with_temp_column_names(docs), REPEAT_WINDOW_WORDS
    )
    is_changed = col("n_removed") > 0
    return _restore_columns(
        docs,
        _replace_text(
            deduped_df.filter(~is_changed | (col("n_removed") < col("n_words"))),
            is_changed,
            "kept_text",
        ),
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags. All rows are kept; those without PII, including null and empty texts, are unchanged."""
    return _restore_columns(
        docs,
        _replace_text(
            pii.redact_personal_data(_with_temp_column_names(docs)),
            size("spans") > 0,
            "redacted_text",
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks into 2,048-token sequences. Null or empty text yields only the EOS id."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the packed chunks.

    Each stage is written as Parquet to `<output_dir>/<stage>` and read back for the next. `output_dir` must be a new
    directory, and defaults to one under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the output of each stage")
    args = parser.parse_args()
    run(start_session(), args.corpus, args.output)
