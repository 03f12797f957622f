"""Queries that run each operator on a full corpus table, returning metrics and digests instead of full text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from wagemill.llm import (
    bpe,
    chat,
    embeddings,
    hamming,
    licenses,
    minhash,
    packing,
    pii,
    quality,
    substrings,
)
from wagemill.llm.compiled_bpe import CompiledBpe
from wagemill.llm.pii_candidates import CERTAIN_KINDS
from wagemill.llm.tables import read_corpus_table, read_texts, tokenizer_file
from wagemill.llm.tokens import WordEncoder

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
MIN_QUALITY = 0.3
QUERY_STRIDE = 20


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans and return each document's word counts and remaining-text digest."""
    docs = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    single_spaced = regexp_replace(
        regexp_replace("kept_text", r"[\x09-\x0D]", " "), "  +", " "
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
    )


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by sign-code Hamming distance for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codes = vectors.select("vec_id", hamming.sign_code(col("embedding")).alias("code"))
    return hamming.nearest_codes(codes, codes.filter(col("vec_id") % QUERY_STRIDE == 0))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with its token ids and their checksum."""
    chunks = packing.pack_documents(
        docs,
        WordEncoder(tokenizer_file(WORD_VOCABULARY, tokenizer_dir)),
        END_OF_DOCUMENT,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def harmonic_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII in each document: counts and a digest of the `certain` spans, plus a list of all spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return pii.redact_personal_data(read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, CERTAIN_KINDS),
        sha2(format_spans(F.filter("spans", lambda span: span["certain"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a word-bigram Jaccard similarity of at least 0.8."""
    return minhash.near_duplicate_groups(
        read_texts(spark, data_dir), minhash.MinHash(shingle_words=2)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.ByteBpe.from_file(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return bpe.round_trip(read_texts(spark, data_dir), tokenizer).select(
        "doc_id", "n_tokens", *digests
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions one of the three common licence families, plus all detected licences."""
    families = F.filter(
        "detections", lambda detection: detection["tier"] == licenses.FAMILY
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(families).cast("bigint").alias("n_base"),
        array_min(families["start"]).alias("first_word"),
        array_max(families["start"]).alias("last_word"),
        format_labels(families["label"]).alias("base_labels"),
        format_labels(concat(families["label"], col("licenses"))).alias("labels"),
        "score",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors, linking pairs with the same label and a cosine similarity of at least 0.98."""
    return embeddings.near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the labels of the 20% holdout split."""
    model = quality.fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir),
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored = quality.score_quality(read_texts(spark, data_dir), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def chat_perspectives(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a training example (text, token ids and loss masks) for each participant in each conversation."""
    examples = chat.rotate_perspectives(
        read_corpus_table(spark, data_dir, "conversations")
    ).drop("messages", "context")
    return chat.with_token_masks(
        examples, CompiledBpe.from_file(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    )
