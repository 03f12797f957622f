"""Quality classifier using multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The model encodes every passage, learns attention
weights over them, and computes the score from their weighted mean. A low-quality passage can therefore give a document
a low score even if its average quality is good.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from wagemill.llm import arrays, tasks
from wagemill.llm.words import LOWERCASE_TABLE, TokenizedTexts
from wagemill.operators.frames import broadcast_if_small, checkpoint

PASSAGE_WORDS = 48
SAMPLE_DOCS = 6000
SAMPLE_PASSAGES = 80_000

_WORD_LENGTHS = 12
_WORD_BUCKETS = 96
_HIDDEN_DIM = 24
_ATTENTION_DIM = 12
_STEPS = 600
_BATCH_DOCS = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


def _classify_byte(byte: int) -> str:
    """Return a byte's character class. Each ASCII punctuation mark has its own; other bytes are grouped by type."""
    char = chr(byte)
    if byte >= 0x80:
        return "non-ASCII"
    if char.isalnum():
        return "digit" if char.isdigit() else "capital" if char.isupper() else "letter"
    return char if char.isprintable() or char == "\n" else "control"


_CHAR_CLASSES = sorted(set(map(_classify_byte, range(256))))
_BYTE_TO_CHAR_CLASS = bytes(
    _CHAR_CLASSES.index(_classify_byte(byte)) for byte in range(256)
)
_REPEAT_LAGS = (1, 2, 3)
NUM_FEATURES = (
    len(_CHAR_CLASSES) + _WORD_LENGTHS + _WORD_BUCKETS + len(_REPEAT_LAGS) + 3
)


def _count_duplicate_hashes(
    hashes: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count the duplicate hashes in each group, excluding first occurrences."""
    keys = np.sort(group_ids << 32 | (hashes >> 32).view(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_groups)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature row for each passage and the passage count of each text.

    Texts are split evenly into passages of at most `PASSAGE_WORDS` words; a text with no words has one empty passage.
    Features are per-word rates of character classes, word lengths, hashed words and several types of repetition.
    """
    words = TokenizedTexts(texts, LOWERCASE_TABLE)
    counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids = arrays.run_ids(counts)
    passage_positions = arrays.concat_ranges(0, counts)
    word_offsets = (
        words.first[text_ids]
        + passage_positions * words.counts[text_ids] // counts[text_ids]
    )
    passage_lengths = np.diff(word_offsets, append=words.first[-1])
    byte_offsets = words.text_starts[text_ids]
    byte_offsets[passage_positions > 0] = words.starts[
        word_offsets[passage_positions > 0]
    ]
    passage_ids = arrays.run_ids(passage_lengths)
    num_passages = len(passage_lengths)

    def build_histogram(
        row_ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            row_ids * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    class_ids = np.frombuffer(words.raw.translate(_BYTE_TO_CHAR_CLASS), np.uint8)[
        1 : words.text_starts[-1]
    ]
    hashes = words.hashes
    word_text_ids = text_ids[passage_ids]
    repeat_masks = [
        (hashes[lag:] == hashes[:-lag]) & (passage_ids[lag:] == passage_ids[:-lag])
        for lag in _REPEAT_LAGS
    ]
    trigrams = np.flatnonzero(word_text_ids[2:] == word_text_ids[:-2])
    repeated_trigrams = _count_duplicate_hashes(
        arrays.rolling_hash(hashes, 3)[trigrams], word_text_ids[trigrams], len(counts)
    )
    feature_counts = [
        build_histogram(
            arrays.run_ids(np.diff(byte_offsets, append=words.text_starts[-1])),
            class_ids,
            len(_CHAR_CLASSES),
        ),
        build_histogram(
            passage_ids,
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
        build_histogram(
            passage_ids, (hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
        ),
        *(
            np.bincount(passage_ids[lag:][mask], minlength=num_passages)
            for lag, mask in zip(_REPEAT_LAGS, repeat_masks)
        ),
        _count_duplicate_hashes(hashes, passage_ids, num_passages),
        (repeated_trigrams / np.maximum(words.counts, 1))[text_ids] * passage_lengths,
        passage_lengths,
    ]
    # Smooth the denominator with a pseudocount to avoid inflated rates for very short passages.
    rates = np.column_stack(feature_counts).astype(np.float32) / (
        passage_lengths[:, None] + 4
    ).astype(np.float32)
    return np.log1p(rates), counts


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ForwardPass:
    """A forward pass over a batch of bags. Caches the activations needed by `gradient`."""

    def __init__(self, weights: Weights, features: np.ndarray, counts: np.ndarray):
        self.weights = weights
        self.features = features
        self.bag = arrays.run_ids(counts)
        offsets = arrays.offsets(counts)[:-1]
        self.encoded = np.tanh(features @ weights.encoder + weights.encoder_bias)
        self.content = np.tanh(self.encoded @ weights.content)
        self.gate = arrays.sigmoid(self.encoded @ weights.gate)
        logits = (self.content * self.gate) @ weights.attention
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets)[self.bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, offsets)[self.bag]
        self.pooled = np.add.reduceat(self.attention[:, None] * self.encoded, offsets)
        self.scores = arrays.sigmoid(self.pooled @ weights.output + weights.output_bias)

    def gradient(self, targets: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to the weights."""
        weights = self.weights
        d_output = (self.scores - targets) / len(targets)
        d_pooled = np.outer(d_output, weights.output)[self.bag]
        d_logits = self.attention * (
            (self.encoded - self.pooled[self.bag]) * d_pooled
        ).sum(axis=1)
        d_tanh = np.outer(d_logits, weights.attention) * self.gate
        d_content = d_tanh * (1 - self.content**2)
        d_gate = d_tanh * self.content * (1 - self.gate)
        d_encoded = (
            self.attention[:, None] * d_pooled
            + d_content @ weights.content.T
            + d_gate @ weights.gate.T
        )
        d_encoded *= 1 - self.encoded**2
        return Weights(
            self.features.T @ d_encoded,
            d_encoded.sum(axis=0),
            self.encoded.T @ d_content,
            self.encoded.T @ d_gate,
            d_logits @ (self.content * self.gate),
            d_output @ self.pooled,
            d_output.sum(keepdims=True),
        )


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    weights: Weights

    @classmethod
    def train(
        cls,
        features: np.ndarray,
        counts: np.ndarray,
        targets: np.ndarray,
        seed: int = 0,
    ) -> "QualityModel":
        """Train with Adam on bags of `counts` passages. With no training data, the model always scores 0.5."""
        rng = np.random.default_rng(seed)
        shapes = [
            (NUM_FEATURES, _HIDDEN_DIM),
            (_HIDDEN_DIM,),
            (_HIDDEN_DIM, _ATTENTION_DIM),
            (_HIDDEN_DIM, _ATTENTION_DIM),
            (_ATTENTION_DIM,),
        ]
        initial_weights = [rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes]
        weights = Weights(
            *initial_weights, output=np.zeros(_HIDDEN_DIM), output_bias=np.zeros(1)
        )
        if not len(counts):
            return cls(np.zeros(NUM_FEATURES), weights)
        centre = features.mean(axis=0, dtype=np.float64)
        offsets = arrays.offsets(counts)
        moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
        for step in range(1, _STEPS + 1):
            batch = rng.choice(
                len(counts), min(_BATCH_DOCS, len(counts)), replace=False
            )
            forward = ForwardPass(
                weights,
                features[arrays.concat_ranges(offsets[batch], counts[batch])] - centre,
                counts[batch],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, grad, (first_moment, second_moment) in zip(
                weights, forward.gradient(targets[batch]), moments
            ):
                grad += _WEIGHT_DECAY * weight
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return cls(centre, weights)

    def score(self, texts: pa.Array) -> tuple:
        """Return the score and per-passage attention weights of each text."""
        features, counts = passage_features(texts)
        forward = ForwardPass(self.weights, features - self.centre, counts)
        return forward.scores, pa.ListArray.from_arrays(
            arrays.offsets(counts), forward.attention.astype(np.float32)
        )


def _build_feature_bags(texts: pa.Array) -> tuple:
    features, counts = passage_features(texts)
    return counts, [
        bag.tobytes()
        for bag in np.split(features.astype(np.float16), arrays.offsets(counts)[1:-1])
    ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_docs: int = SAMPLE_DOCS,
    sample_passages: int = SAMPLE_PASSAGES,
) -> QualityModel:
    """Train a quality model on the documents labelled 1 (good) or 0 (bad) in `labels`.

    Whole documents are sampled in hash order, up to `sample_docs` documents and `sample_passages` passages.
    Features are extracted on the executors, and only the bounded feature matrix is collected to the driver. Null labels
    and ids are dropped, multiple labels for one id are averaged, and rows are deduplicated.
    """
    doc_id = tasks.column(id_col).alias("doc_id")
    texts = docs.select(doc_id, tasks.column(text_col).alias("text"))
    targets = labels.select(
        doc_id, tasks.column(label_col).cast("double").alias("target")
    ).dropna()
    targets = (
        targets.groupBy("doc_id")
        .agg(avg("target").alias("target"))
        .join(texts, "doc_id", "semi")
    )
    sampled_targets = broadcast_if_small(
        targets.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_docs)
    )
    sample = (
        texts.join(sampled_targets, "doc_id")
        .select(xxhash64("doc_id", "text").alias("key"), "text", "target")
        .distinct()
    )
    bags = checkpoint(
        tasks.add_text_derived_columns(
            sample, "text", "passages bigint, features binary", _build_feature_bags
        ).drop("text")
    )

    bag_sizes = (
        bags.filter(col("passages") <= sample_passages)
        .select("key", "passages")
        .orderBy("key")
        .limit(sample_docs)
    )
    bag_sizes = bag_sizes.withColumn(
        "total", F.sum("passages").over(Window.orderBy("key"))
    )
    selected_keys = broadcast(bag_sizes.filter(col("total") <= sample_passages))
    bags = bags.join(selected_keys, "key", "semi").toArrow().sort_by("key")
    features = np.frombuffer(
        b"".join(bags["features"].to_pylist()), np.float16
    ).reshape(-1, NUM_FEATURES)
    return QualityModel.train(
        features, bags["passages"].to_numpy(), bags["target"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a quality `score` from 0 to 1 (higher is better) and per-passage `attention` weights to each row.

    The score depends only on the text, which is never truncated. Null text is treated as empty. Rows are scored
    independently without a shuffle, so duplicates are preserved and empty input gives empty output. The new columns
    overwrite existing columns with the same names; all other columns pass through.
    """
    return tasks.add_text_derived_columns(
        docs, text_col, "score double, attention array<float>", model.score
    )
