"""Vectorized word tokenization that avoids creating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagemill.llm.arrays import mix64, offsets, concat_ranges

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


# Byte translation tables. Bytes mapped to a space act as word separators; only ASCII A-Z is ever lowercased.
CASE_PRESERVING_TABLE = _build_translation_table(string.whitespace, lower_case=False)
LOWERCASE_TABLE = _build_translation_table(string.whitespace, lower_case=True)
ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum()),
    lower_case=True,
)


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch. Null texts have no words.

    `raw` holds the UTF-8 bytes of all texts, each surrounded by spaces. Text `t` starts at offset `text_starts[t]`.
    Word `w` is `raw[starts[w]:ends[w]]`. Text `t` has `counts[t]` words, starting at word index `first[t]`.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, spelling: bytes = CASE_PRESERVING_TABLE
    ):
        encoded = texts.fill_null("").cast(pa.large_binary())
        self.raw = b" ".join([b"", *encoded.to_numpy(zero_copy_only=False), b" " * 8])
        self.text_starts = offsets(pc.binary_length(encoded).to_numpy() + 1) + 1
        self._bytes = np.frombuffer(self.raw.translate(spelling), np.uint8)
        is_word_byte = self._bytes != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))

        def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(blocks[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_block(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_block(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return hashes

    @cached_property
    def spaces(self) -> np.ndarray:
        """Offsets in `stream` of the space before each word, followed by the offset of the trailing space."""
        return offsets(self.ends - self.starts + 1)

    @cached_property
    def stream(self) -> str:
        """All words, with a single space around each. Uses one character per byte to keep automata compact."""
        mask = self._bytes != _SPACE
        mask[0] = mask[self.ends] = True
        return self._bytes[mask].tobytes().decode("latin-1")

    def phrase(self, start: int, end: int) -> str:
        """Return the slice of `stream` from word `start` to word `end` (exclusive), with a space at both ends."""
        return self.stream[self.spaces[start] : self.spaces[end] + 1]

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.first, word_idx, side="right") - 1
