"""A faster `ByteBpe` for text with many distinct short words, such as conversations."""

from functools import cached_property

import tiktoken

from wagemill.llm.bpe import ByteBpe

# Longer pre-tokens fall back to the rank queue, which avoids quadratic time in the pre-token length.
SHORT_BYTES = 256


class CompiledBpe(ByteBpe):
    """Tokenizer that produces the same ids as `ByteBpe` but delegates short pre-tokens to tiktoken's native code."""

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    def merge(self, piece: bytes) -> list[int]:
        """Return the token ids of one pre-token, which must be valid UTF-8."""
        return (
            self._unsplit.encode_ordinary(piece.decode())
            if len(piece) <= SHORT_BYTES
            else super().merge(piece)
        )
