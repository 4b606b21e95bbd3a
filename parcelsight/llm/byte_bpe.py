"""Byte-level BPE encoding and decoding that shares work between words.

The distinct words of a batch are visited in sorted order, which is a
depth-first walk of their trie.  Every trie node (a prefix) keeps one state: the
last token of its encoding.  A prefix's encoding is that of a shorter prefix
plus this token, so each shared prefix is encoded once for all words below it.
The ids equal those of the ``tokenizers`` library for the same vocabulary file.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.llm.common import read_documents, text_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# How the vocabulary's pre-tokeniser cuts text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD = regex.compile(WORD_PATTERN)

# Text is first cut where a run of blanks or line ends begins: no word spans
# such a place.  That holds only if these are the text's only white space.
_PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+$")
_OTHER_SPACE = re.compile(r"[^\S \n]")

# Words and pieces remembered by one Python worker before it starts afresh.
MEMO_ENTRIES = 600_000


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = {chr(b): b for b in plain}
    rest = [b for b in range(256) if chr(b) not in symbols]
    return symbols | {chr(256 + n): b for n, b in enumerate(rest)}


class ByteBpe:
    """One vocabulary with the words it has encoded so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = _byte_symbols()
        self.ids = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: token for token, i in self.ids.items()}
        self.token_bytes |= {i: content.encode() for content, i in self.special.items()}
        self.longest = max(map(len, self.ids))
        self.packed = {i: i.to_bytes(4, "little") for i in self.token_bytes}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        token_id = spec["model"]["vocab"]
        self.merge_rank = {(token_id[a], token_id[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made_of = {token_id[a + b]: (token_id[a], token_id[b], rank)
                        for rank, (a, b) in reversed([*enumerate(merges)])}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}
        self.specials_packed = {content: self.packed[i] for content, i in self.special.items()}
        self.pieces: dict[str, bytes] = dict(self.specials_packed)
        self.stable: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge (0 left, 1 right) while ``token`` is built,
        each with the rank of the merge that consumes it."""
        edge, consumed = [(token, len(self.merge_rank))], None
        while token in self.made_of:
            *parts, consumed = self.made_of[token]
            token = parts[side]
            edge.append((token, consumed))
        return edge

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the two neighbours before each is complete.
        Of equal merges the leftmost comes first."""
        for a, a_consumed in self._edge(left, 1):
            for b, b_consumed in self._edge(right, 0):
                rank = self.merge_rank.get((a, b))
                if rank is not None and rank < a_consumed and rank <= b_consumed:
                    return False
        return True

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Each word's ids as little-endian 32-bit integers."""
        ids, packed, stable, longest = self.ids, self.packed, self.stable, self.longest
        result, before, tokens, starts = {}, b"", [0], [0]
        for word in sorted(map(str.encode, words)):
            size, depth = len(word), 0
            most = min(size, len(before))
            while depth < most and word[depth] == before[depth]:
                depth += 1
            del tokens[depth + 1:], starts[depth + 1:]
            for end in range(depth + 1, size + 1):
                for start in range(end - longest if end > longest else 0, end):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = (tokens[start], token)
                        fits = stable.get(pair)
                        if fits is None:
                            fits = stable[pair] = self._stays_apart(*pair)
                        if not fits:
                            continue
                    tokens.append(token)
                    starts.append(start)
                    break
            end, parts = size, []
            while end:
                parts.append(packed[tokens[end]])
                end = starts[end]
            parts.reverse()
            result[word.decode()] = b"".join(parts)
            before = word
        return result

    def _learn(self, pieces: set[str]) -> None:
        """Remember the encoding of pieces that have not been met yet."""
        if len(self.words) > MEMO_ENTRIES:
            self.words.clear()
        if len(self.stable) > 4 * MEMO_ENTRIES:
            self.stable.clear()
        split = {piece: _WORD.findall(piece) for piece in pieces}
        self.words |= self.encode_words(set(chain.from_iterable(split.values())).difference(self.words))
        words = self.words
        self.pieces |= {piece: b"".join([words[w] for w in parts]) for piece, parts in split.items()}

    def split(self, text: str) -> list[str]:
        """The text in pieces that are encoded by themselves; special tokens are
        pieces of their own."""
        if self.special_split and any(token in text for token in self.special):
            return [piece for part in self.special_split.split(text)
                    for piece in ([part] if part in self.special else self._plain(part))]
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        return (_WORD if _OTHER_SPACE.search(text) else _PIECE).findall(text)

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        split = [self.split(text) for text in texts]
        needed = set().union(*split)
        if len(self.pieces) > MEMO_ENTRIES:
            self.pieces = dict(self.specials_packed)
        self._learn(needed.difference(self.pieces))
        encoded = self.pieces.__getitem__
        return [b"".join(map(encoded, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        table = self.token_bytes
        return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    """The worker's copy of a vocabulary, read once."""
    return ByteBpe(path)


def _round_trip(path: str):
    def digests(texts: pa.Array) -> pa.Array:
        bpe, rows = vocabulary(path), []
        for part in text_slices(texts):
            for ids in bpe.encode_batch(part):
                rows.append({"n_tokens": len(ids) // 4, "ids_sha256": hashlib.sha256(ids).hexdigest(),
                             "decoded_sha256": hashlib.sha256(bpe.decode(ids).encode()).hexdigest()})
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                                         ("decoded_sha256", pa.string())]))
    return digests


def token_digests(documents: DataFrame, path: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded
    from them.  Null texts count as empty; each input row gives one row."""
    found = F.arrow_udf(_round_trip(path), "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return documents.select("doc_id", found(F.col("text")).alias("t")).select("doc_id", "t.*")


def tokenizer_file(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the usual one in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def documents_token_digests(spark, folder: str) -> DataFrame:
    """Encode and decode every document of a corpus folder."""
    return token_digests(read_documents(spark, folder), tokenizer_file())
