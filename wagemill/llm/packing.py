"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A piece longer than 1/(k+1) and at most 1/k of the capacity belongs to size class k, and a sequence of that class
holds exactly k pieces. Each partition therefore keeps one open sequence per class and is packed independently, so the
job runs in a single pass without a shuffle.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from wagemill.llm import tasks
from wagemill.llm.tokens import ID_BYTES, Encoder, pack_ids
from wagemill.operators.frames import estimate_size_bytes

# Each partition ends with one partially filled sequence, so coalesce partitions to about this much input.
_WORKER_BYTES = 2**21
_CHUNK_BYTES = 2**22
_SEQUENCES_PER_BATCH = 256

_PIECE_SCHEMA = "doc_id bigint, doc_tokens bigint, start bigint, token_ids binary, length bigint, sequence_id bigint, offset bigint"


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return self._replace(
            start=self.start + start,
            token_ids=self.token_ids[start * ID_BYTES : end * ID_BYTES],
        )


@dataclass(frozen=True)
class HarmonicPacking:
    """Packing strategy for sequences of `capacity` tokens.

    A piece that would leave more than a `slack` fraction of its slot empty is split to exactly fill a slot of the next
    size class, and the remainder is reclassified. A `slack` of 1 gives the fewest splits and the most padding. Pieces
    too short for any of the `classes`, and those left in open sequences at the end, are concatenated.
    """

    capacity: int = 2048
    classes: int = 32
    slack: float = 0.05

    def __post_init__(self):
        if not 1 <= self.classes <= self.capacity or not 0 <= self.slack <= 1:
            raise ValueError(
                "classes must be from 1 to capacity, and slack from 0 to 1"
            )

    def cut(self, document: Piece) -> Iterator[Piece]:
        start = 0
        while remaining := document.length - start:
            size_class = max(self.capacity // remaining, 1)
            if size_class < self.classes and remaining < (1 - self.slack) * (
                self.capacity // size_class
            ):
                size_class += 1
            end = start + min(remaining, self.capacity // size_class)
            yield document.part(start, end)
            start = end

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack one partition's documents, yielding each sequence as soon as it is complete."""
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        mixed_sequence, free_capacity = [], self.capacity

        def append_to_mixed(piece: Piece) -> Iterator[list[Piece]]:
            nonlocal mixed_sequence, free_capacity
            if piece.length >= free_capacity:
                yield [*mixed_sequence, piece.part(0, free_capacity)]
                piece, mixed_sequence, free_capacity = (
                    piece.part(free_capacity, piece.length),
                    [],
                    self.capacity,
                )
            if piece.length:
                mixed_sequence.append(piece)
                free_capacity -= piece.length

        for piece in itertools.chain.from_iterable(map(self.cut, documents)):
            size_class = self.capacity // piece.length
            if size_class > self.classes:
                yield from append_to_mixed(piece)
                continue
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)
        for piece in itertools.chain.from_iterable(open_sequences.values()):
            yield from append_to_mixed(piece)
        if mixed_sequence:
            yield mixed_sequence


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    method: HarmonicPacking = HarmonicPacking(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, append `eos_id` to each, and pack every token into exactly one sequence.

    Returns one row per piece: `doc_id`, `doc_tokens`, `start` in the document, `token_ids`, `length`, `sequence_id`
    and `offset` in the sequence. Each partition is packed in id order, so task retries are deterministic.

    Null or empty text produces only `eos_id`, and long text spans as many sequences as needed. Duplicate rows and rows
    with a null id are packed like any other. Other columns are ignored, and empty input gives an empty result.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    eos_bytes = pack_ids([eos_id])

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for chunk in tasks.iter_text_chunks(batches, "text", _CHUNK_BYTES):
            for doc_id, token_ids in zip(
                chunk["doc_id"].to_pylist(),
                broadcast_encoder.value.encode_all(chunk["text"].fill_null("")),
            ):
                yield Piece(
                    doc_id, len(token_ids) // ID_BYTES + 1, 0, token_ids + eos_bytes
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sequences = enumerate(
            method.pack(encode_documents(batches)),
            TaskContext.get().partitionId() << 32,
        )
        while sequence_batch := list(itertools.islice(sequences, _SEQUENCES_PER_BATCH)):
            rows = []
            for sequence_id, pieces in sequence_batch:
                offsets = itertools.accumulate(
                    (piece.length for piece in pieces), initial=0
                )
                rows += [
                    (*piece, piece.length, sequence_id, offset)
                    for piece, offset in zip(pieces, offsets)
                ]
            yield list(zip(*rows))

    texts = docs.select(
        tasks.column(id_col).cast("bigint").alias("doc_id"),
        tasks.column(text_col).alias("text"),
    )
    num_partitions = min(
        tasks.num_partitions_for(estimate_size_bytes(docs), _WORKER_BYTES), 2**31 - 1
    )
    return tasks.map_batches(
        texts.coalesce(num_partitions).sortWithinPartitions("doc_id", "text"),
        _PIECE_SCHEMA,
        pack_partition,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = HarmonicPacking.capacity
) -> DataFrame:
    """Return one row per `sequence_id` with its piece `lengths` (for attention masks) and its `token_ids`.

    Sequences are padded to `capacity`, except those with a power-of-two length, which can be batched as is.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "token_ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded_size = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
        * ID_BYTES
    )
    padded = rpad(token_ids, padded_size, lit(pack_ids([pad_id])))
    return sequences.select(
        "sequence_id", col("pieces.length").alias("lengths"), padded.alias("token_ids")
    )
