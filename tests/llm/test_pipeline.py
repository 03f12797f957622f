"""Test the pipeline from raw documents to packed sequences. The documents and email address are synthetic."""

from random import Random

import corpus_pipeline
from tests.llm.corpus import create_df, prose, with_extra_columns, write_corpus
from tests.support import collect_sorted_rows


def test_each_stage_changes_only_its_target_documents(spark, tmp_path):
    rng = Random(9)
    clean = {
        doc_id: prose(rng, rng.randint(70, 300)).replace(" ka ", "\n\n")
        for doc_id in range(100)
    }
    low_quality = {
        doc_id: prose(rng, 80).upper().replace(" ", "!! ") for doc_id in range(100, 130)
    }
    prefix = prose(rng, 60)
    suffix = prose(rng, 60)
    passage = " ".join(clean[2].split()[5:60])
    injected = {
        200: clean[0],
        201: clean[1] + " end",
        202: f"{prefix} zzz {passage}\n{suffix}",
        203: passage,
        204: f"{prefix[::-1]} jo@example.org",
    }
    docs = [
        (doc_id, text, "xx", "web", len(text))
        for doc_id, text in (clean | low_quality | injected).items()
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(120)]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=docs, labels=labels), f"{tmp_path}/out"
    )

    def read_stage_output(stage: str) -> dict:
        rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/{stage}"))
        assert all(metadata == ["xx", "web", len(text)] for _, text, *metadata in rows)
        return {doc_id: text for doc_id, text, *_ in rows}

    assert read_stage_output("quality") == clean | injected
    assert read_stage_output("near_duplicates") == clean | {
        doc_id: injected[doc_id] for doc_id in (202, 203, 204)
    }
    assert read_stage_output("repeated_passages") == clean | {
        202: f"{prefix} zzz {suffix}",
        204: injected[204],
    }
    assert read_stage_output("personal_data") == clean | {
        202: f"{prefix} zzz {suffix}",
        204: f"{prefix[::-1]} [EMAIL]",
    }
    assert {row.doc_id for row in packed_df.collect()} == {*clean, 202, 204}


def test_removes_repeated_passages_of_at_least_twenty_words(spark, tmp_path):
    words = [f"w{i}" for i in range(200)]
    passages = {1: words[:19], 2: words[30:50], 3: words[100:149]}
    docs = [
        (0, " ".join(words)),
        *(
            (doc_id, f"in{doc_id} {' '.join(passage)} out{doc_id}")
            for doc_id, passage in passages.items()
        ),
    ]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, create_df(spark, docs), write_corpus(tmp_path)
    )
    assert collect_sorted_rows(deduped_df) == [
        *docs[:2],
        (2, "in2 out2"),
        (3, "in3 out3"),
    ]


def test_stages_handle_edge_cases_and_preserve_columns_with_conflicting_names(
    spark, tmp_path
):
    long_text = prose(Random(10), 40_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, long_text, None, None, 7),
    ]
    extra_cols = ("score", "spans", "kept_text", "n_words", "kept", "carried_2")
    df = with_extra_columns(create_df(spark, docs, "documents"), *extra_cols)
    data_dir = write_corpus(tmp_path)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, df, data_dir).write.parquet(f"{tmp_path}/{name}")
        assert spark.read.parquet(f"{tmp_path}/{name}").dtypes == df.dtypes
        df = spark.read.parquet(f"{tmp_path}/{name}")
    expected = [
        (None, "no id", None),
        (1, None, None),
        (2, "", None),
        (3, "twice", None),
        (4, long_text, 7),
    ]
    assert collect_sorted_rows(df, "doc_id", "text", "n_chars", *extra_cols) == [
        (*row, *extra_cols) for row in expected
    ]
    assert corpus_pipeline.pack_sequences(spark, df, data_dir).filter(
        "start = 0"
    ).count() == len(expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
