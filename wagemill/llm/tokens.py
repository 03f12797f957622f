"""Token id encoding for training. Ids are packed into bytes as little-endian unsigned 32-bit integers."""

import os
import struct
from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wagemill.errors import ConfigurationError

ID_BYTES = 4
# An encoder caches token ids per word and clears the cache when it exceeds this size.
CACHE_BYTES = 64 * 2**20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.large_binary()})
_WORDS_PER_CALL = 250
# A rare word used as a delimiter to encode many words in one call, which is much cheaper than one call per word.
_SEPARATOR = "^"


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder(Protocol):
    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text."""


class WordEncoder:
    """Encoder that caches token ids per distinct word. Requires a `tokenizers` tokenizer that discards whitespace."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        sample_text = "It's  one,\ttwo\n3 words "
        if [
            token for word in sample_text.split() for token in self._ids(word)
        ] != self._ids(sample_text):
            raise ConfigurationError(
                f"The ids of {path} depend on the white space between words"
            )
        self._separator = self._ids(_SEPARATOR)

    def _ids(self, text: str) -> list[int]:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode(self, words: list[str]) -> list[bytes]:
        """Return each word's packed token ids. Falls back to one call per word if any word yields the separator id."""
        if len(self._separator) == 1:
            ids = np.array(self._ids(f" {_SEPARATOR} ".join(words)), "<u4")
            offsets = (np.flatnonzero(ids == self._separator[0]) * ID_BYTES).tolist()
            if len(offsets) == len(words) - 1:
                packed = ids.tobytes()
                return [
                    packed[start + ID_BYTES : end]
                    for start, end in zip([-ID_BYTES, *offsets], [*offsets, None])
                ]
        return [pack_ids(self._ids(word)) for word in words]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text."""
        if self._known.nbytes > CACHE_BYTES:
            self._known = _WORD_CACHE_SCHEMA.empty_table()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        indexed = words.flatten().dictionary_encode()
        hits = self._known.filter(pc.is_in(self._known["word"], indexed.dictionary))
        misses = indexed.dictionary.filter(
            pc.invert(pc.is_in(indexed.dictionary, hits["word"]))
        )
        batches = (
            misses[i : i + _WORDS_PER_CALL].to_pylist()
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_entries = pa.table(
            [misses, [ids for batch in batches for ids in self._encode(batch)]],
            schema=_WORD_CACHE_SCHEMA,
        )
        self._known, lookup = (
            pa.concat_tables([cached, new_entries]) for cached in (self._known, hits)
        )
        ids = (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(indexed.dictionary, lookup["word"]))
            .take(indexed.indices)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type)
        ).to_pylist()
