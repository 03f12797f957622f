"""PII detection and redaction: generate candidate spans, score them with boosted trees, and filter by threshold."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from wagemill.errors import ConvergenceError
from wagemill.llm import arrays, tasks
from wagemill.llm.boosting import BoostedTrees, min_cost_threshold, platt_scaling
from wagemill.llm.pii_candidates import (
    NUM_FEATURES,
    GENERATORS,
    KINDS,
    Candidate,
    generate_candidates,
)
from wagemill.llm.pii_examples import generate_synthetic_examples

SAMPLE_CANDIDATES = 50_000
# Cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
MISS_COST = 2.0
_DEFAULT_EXAMPLES = 6000

_GENERATOR_IS_CERTAIN = np.array([generator.certain for generator in GENERATORS])
_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, probability: double, certain: boolean>>, "
    "redacted_text string"
)


def _get_generator_indices(features: np.ndarray) -> np.ndarray:
    return features[:, : len(GENERATORS)].argmax(axis=1)


@dataclass(frozen=True)
class Detector:
    """Boosted-tree PII classifier with Platt scaling and a decision threshold per generator."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: np.ndarray

    @classmethod
    def train(
        cls, features: np.ndarray, labels: np.ndarray, miss_cost: float = MISS_COST
    ) -> "Detector":
        """Fit the trees on 75% of the candidates and calibrate on the held-out 25%."""
        held_out = np.arange(len(labels)) % 4 == 3
        if len(np.unique(labels[~held_out])) < 2 or not held_out.any():
            raise ConvergenceError(
                "A detector needs examples of both personal and harmless candidates"
            )
        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        margins = trees.margins(features[held_out])
        held_out_labels = labels[held_out]
        generator_indices = _get_generator_indices(features[held_out])
        slope, offset = platt_scaling(margins, held_out_labels)
        probs = arrays.sigmoid(slope * margins + offset)
        generator_masks = [generator_indices == i for i in range(len(GENERATORS))]
        thresholds = [
            min_cost_threshold(probs[mask], held_out_labels[mask], miss_cost)
            for mask in generator_masks
        ]
        return cls(trees, slope, offset, np.array(thresholds))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        probs = arrays.sigmoid(self.slope * self.trees.margins(features) + self.offset)
        return np.where(
            _GENERATOR_IS_CERTAIN[_get_generator_indices(features)], 1.0, probs
        )

    def redact(self, texts: pa.Array) -> tuple:
        """Return each text's selected spans, and the text with those spans replaced by tags."""
        candidates, features = generate_candidates(texts)
        accepted = defaultdict(list)
        for candidate, probability in zip(
            candidates, self.probabilities(features).tolist()
        ):
            if probability >= self.thresholds[candidate.generator]:
                accepted[candidate.text].append((candidate, probability))
        spans = [
            _select_spans(accepted[row]) if row in accepted else []
            for row in range(len(texts))
        ]
        redacted = [
            _redact_spans(texts[row].as_py(), spans[row]) for row in sorted(accepted)
        ]
        source_idx = np.arange(len(texts))
        source_idx[sorted(accepted)] = len(texts) + np.arange(len(redacted))
        return spans, pa.concat_arrays([texts, pa.array(redacted, texts.type)]).take(
            source_idx
        )


def _select_spans(accepted: list[tuple[Candidate, float]]) -> list[tuple]:
    """Select spans in descending probability order, skipping those already fully covered unless they are `certain`."""
    covered = bytearray(max(candidate.end for candidate, _ in accepted))
    spans = []
    for (_, generator_idx, start, end), probability in sorted(
        accepted, key=lambda pair: (-pair[1], pair[0])
    ):
        generator = GENERATORS[generator_idx]
        if generator.certain or covered.find(0, start, end) >= 0:
            covered[start:end] = b"\1" * (end - start)
            spans.append((generator.kind, start, end, probability, generator.certain))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:3]))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    """Replace spans with tags. Overlapping spans are merged under the first span's tag, so all are fully redacted."""
    parts, position = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def labelled_candidates(
    texts: pa.Array, spans: Sequence[Iterable[tuple]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for the candidates that are not `certain`.

    A label is true if the candidate matches one of its text's annotated (kind, start, end) spans.
    """
    candidates, features = generate_candidates(texts)
    annotations = {
        (row, *span) for row, row_spans in enumerate(spans) for span in row_spans
    }
    labels = [
        (row, GENERATORS[generator_idx].kind, start, end) in annotations
        for row, generator_idx, start, end in candidates
    ]
    is_uncertain = ~_GENERATOR_IS_CERTAIN[_get_generator_indices(features)]
    return features[is_uncertain], np.array(labels, bool)[is_uncertain]


@cache
def default_detector() -> Detector:
    """Return a detector trained on synthetic sentences from `pii_examples`, for corpora without annotations."""
    texts, spans = zip(*generate_synthetic_examples(_DEFAULT_EXAMPLES))
    return Detector.train(*labelled_candidates(pa.array(texts), spans))


def fit_detector(
    annotated: DataFrame,
    sample_candidates: int = SAMPLE_CANDIDATES,
    miss_cost: float = MISS_COST,
) -> Detector:
    """Train a detector on rows of `text` and annotated PII `spans` (`kind`, `start`, `end`; null means no spans).

    Candidates are generated and labelled on the executors. A hash-based sample of at most `sample_candidates` is
    collected to the driver.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in tasks.iter_text_chunks(batches, "text"):
            spans = [
                map(itemgetter("kind", "start", "end"), row_spans or [])
                for row_spans in chunk["spans"].to_pylist()
            ]
            features, labels = labelled_candidates(chunk["text"].fill_null(""), spans)
            yield list(map(bytes, features)), labels

    candidates = tasks.map_batches(
        annotated.select("text", "spans"),
        "features binary, personal boolean",
        label_partition,
    )
    sample = (
        candidates.orderBy(xxhash64("features"), "personal")
        .limit(sample_candidates)
        .toArrow()
    )
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(-1, NUM_FEATURES)
    return Detector.train(features, sample["personal"].to_numpy(), miss_cost)


def redact_personal_data(
    docs: DataFrame, detector: Detector | None = None, text_col: str = "text"
) -> DataFrame:
    """Add PII `spans`, sorted by kind and then start, and a `redacted_text` with tags like `[EMAIL]` to each row.

    Each span has a `kind`, `start` and `end` offsets (code points, end exclusive), a `probability` and a `certain`
    flag. Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are `certain` and
    always redacted; the detector classifies all other candidates.

    Null text is treated as empty, and long text is never truncated. Rows are scanned independently, without a shuffle,
    so duplicates are preserved and empty input gives an empty result. The new columns overwrite existing columns of
    the same name, and all others pass through, including the original text.
    """
    return tasks.add_text_derived_columns(
        docs, text_col, _RESULT_SCHEMA, (detector or default_detector()).redact
    )
