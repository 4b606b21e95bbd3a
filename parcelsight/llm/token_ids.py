"""Token ids and token bytes of two kinds of vocabulary, without word memos: a
Python worker holds little more than the vocabulary."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

from parcelsight.llm.byte_bpe import WORD_PATTERN, ByteBpe


class ByteTokens:
    """A byte-level BPE vocabulary in a JSON file."""

    def __init__(self, path: str):
        bpe = ByteBpe(path)
        self.encoding = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=bpe.ids, special_tokens=bpe.special)
        self.token_bytes = bpe.token_bytes

    def ids(self, text: str) -> list[int]:
        """The text's ids; names of special tokens in it give these tokens."""
        return self.encoding.encode(text, allowed_special="all", disallowed_special=())

    def plain_ids(self, text: str) -> list[int]:
        """The text's ids; names of special tokens in it are plain text."""
        return self.encoding.encode_ordinary(text)


class PieceTokens:
    """A sentencepiece vocabulary, whose pieces write a blank as U+2581."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.token_bytes = {i: self._bytes(i) for i in range(self.model.get_piece_size())}

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def plain_ids(self, text: str) -> list[int]:
        """The ids of a text that starts with a blank."""
        # The model adds a blank itself, but not to an empty text.
        return self.model.encode(text[1:], num_threads=1) or [self.model.piece_to_id("▁")]


def byte_lengths(token_bytes: dict[int, bytes]) -> np.ndarray:
    """How many bytes each id stands for."""
    lengths = np.zeros(max(token_bytes) + 1, np.int64)
    for i, token in token_bytes.items():
        lengths[i] = len(token)
    return lengths


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> ByteTokens:
    """The worker's copy of a vocabulary, read once."""
    return ByteTokens(path)


@lru_cache(maxsize=2)
def piece_tokens(path: str) -> PieceTokens:
    """The worker's copy of a vocabulary, read once."""
    return PieceTokens(path)
