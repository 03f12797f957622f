"""Byte-level BPE that tracks pending merges in a hierarchical bitmap of ranks.

Finding the next merge takes three find-first-set operations regardless of pre-token length. Even a megabyte without
spaces is encoded in roughly linear time, whereas rescanning all pairs for each merge would be quadratic.
"""

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from wagemill.errors import ConfigurationError
from wagemill.llm import arrays, tasks
from wagemill.llm.tokens import ID_BYTES, pack_ids

# GPT-2 pre-tokenization pattern: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Approximate memory limit for each tokenizer's cache of encoded pre-tokens. The cache is cleared when it is exceeded.
CACHE_BYTES = 192 * 2**20
_ENTRY_BYTES, _BYTES_PER_CHARACTER = 130, 3


class RankQueue:
    """Priority queue of positions, with one bucket per rank.

    Each leaf bitmap tracks which of 64 buckets are non-empty, and each branch bitmap does the same for 64 leaves.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[int]] = {}
        self._leaves = [0] * ((n_ranks >> 6) + 1)
        self._branches = [0] * ((n_ranks >> 12) + 1)
        self._root = 0

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            heapq.heappush(self._buckets[rank], position)
            return
        self._buckets[rank] = [position]
        leaf, branch = rank >> 6, rank >> 12
        self._leaves[leaf] |= 1 << (rank & 63)
        self._branches[branch] |= 1 << (leaf & 63)
        self._root |= 1 << branch

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop all entries, lowest rank first and then leftmost position, including those pushed during iteration."""
        buckets = self._buckets
        leaves = self._leaves
        branches = self._branches
        while root := self._root:
            branch = (root & -root).bit_length() - 1
            branch_bits = branches[branch]
            leaf = (branch << 6) + (branch_bits & -branch_bits).bit_length() - 1
            leaf_bits = leaves[leaf]
            rank = (leaf << 6) + (leaf_bits & -leaf_bits).bit_length() - 1
            bucket = buckets[rank]
            position = heapq.heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[leaf] = leaf_bits = leaf_bits & (leaf_bits - 1)
                if not leaf_bits:
                    branches[branch] = branch_bits = branch_bits & (branch_bits - 1)
                    if not branch_bits:
                        self._root = root & (root - 1)
            yield rank, position


class ByteBpe:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ConfigurationError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self._split = regex.compile(pattern)
        self._queue = RankQueue(self.size)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a `.tiktoken` file, where each line holds a base64-encoded token, a space and its rank."""
        with open(path, "rb") as file:
            lines = [line.rpartition(b" ") for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def merge(self, piece: bytes) -> list[int]:
        """Return the token ids of one pre-token. Its symbols are kept in a linked list indexed by start offset."""
        get_rank = self.ranks.get
        push = self._queue.push
        size = len(piece)
        if (token_id := get_rank(piece)) is not None:
            return [token_id]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        # Rank of merging each symbol with the next. A queue entry that no longer matches this rank is stale.
        pair_ranks = [None] * size
        for left in range(size - 1):
            pair_ranks[left] = rank = get_rank(piece[left : left + 2])
            if rank is not None:
                push(rank, left)

        for rank, left in self._queue.drain():
            if pair_ranks[left] != rank:
                continue
            right = next_pos[left]
            next_pos[left] = end = next_pos[right]
            prev_pos[end] = left
            pair_ranks[right] = None
            pair_ranks[left] = rank = (
                get_rank(piece[left : next_pos[end]]) if end < size else None
            )
            if rank is not None:
                push(rank, left)
            if left:
                left = prev_pos[left]
                pair_ranks[left] = rank = get_rank(piece[left:end])
                if rank is not None:
                    push(rank, left)

        ids, left = [], 0
        while left < size:
            ids.append(get_rank(piece[left : next_pos[left]]))
            left = next_pos[left]
        return ids

    def _learn(self, pre_token: str) -> bytes:
        if self._known_bytes > CACHE_BYTES:
            self._known.clear()
            self._known_bytes = 0
        self._known_bytes += _ENTRY_BYTES + _BYTES_PER_CHARACTER * len(pre_token)
        ids = self._known[pre_token] = pack_ids(self.merge(pre_token.encode()))
        return ids

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids. Special token strings are treated as ordinary text."""
        lookup, cache_ids = self._known.get, self._learn
        return b"".join(
            [
                lookup(piece) or cache_ids(piece)
                for piece in self._split.findall(text, concurrent=False)
            ]
        )

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        return list(map(self.encode, texts.to_pylist()))

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            list(map(id_to_token.get, range(self.size + 1))), pa.large_binary()
        )

    def decode_all(self, packed: pa.Array) -> pa.Array:
        """Decode each row of packed ids to bytes, or to null if it is malformed or has out-of-vocabulary ids."""
        sizes = pc.binary_length(packed).to_numpy()
        aligned = sizes % ID_BYTES == 0
        ids = np.frombuffer(b"".join(packed.filter(aligned).to_pylist()), "<u4")
        tokens = self._tokens.take(np.minimum(ids, self.size))
        rows = pa.ListArray.from_arrays(
            arrays.offsets(sizes * aligned // ID_BYTES), tokens, mask=pa.array(~aligned)
        )
        return pc.binary_join(rows, pa.scalar(b"", tokens.type))


def encode(df: DataFrame, tokenizer: ByteBpe, text_col: str = "text") -> DataFrame:
    """Tokenize each row's full text, adding packed `token_ids` and their count, `n_tokens`, without a shuffle.

    Null or empty text produces no ids. Rows are encoded independently, so duplicates are preserved and empty input
    gives empty output. The new columns overwrite any with the same names, and all other columns pass through.
    """
    bpe_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> tuple:
        encoded = bpe_bc.value.encode_all(texts)
        return encoded, [len(ids) // ID_BYTES for ids in encoded]

    return tasks.add_text_derived_columns(
        df, text_col, "token_ids binary, n_tokens bigint", encode_batch
    )


def decode(df: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids") -> DataFrame:
    """Decode packed ids into a `decoded` column, which is binary because a sequence may be split mid-character.

    Null ids decode to empty bytes, and out-of-vocabulary ids to null. Rows and columns pass through as in `encode`.
    """
    bpe_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return tasks.add_text_derived_columns(
        df, ids_col, "decoded binary", lambda ids: [bpe_bc.value.decode_all(ids)]
    )


def round_trip(df: DataFrame, tokenizer: ByteBpe, text_col: str = "text") -> DataFrame:
    """Encode and then decode in one Python worker per task, to audit that a corpus is tokenized losslessly."""
    bpe_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip_batch(texts: pa.Array) -> tuple:
        encoded = pa.array(bpe_bc.value.encode_all(texts), pa.binary())
        return (
            encoded,
            pc.divide(pc.binary_length(encoded), ID_BYTES),
            bpe_bc.value.decode_all(encoded),
        )

    return tasks.add_text_derived_columns(
        df,
        text_col,
        "token_ids binary, n_tokens bigint, decoded binary",
        round_trip_batch,
    )
