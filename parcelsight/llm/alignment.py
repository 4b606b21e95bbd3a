"""Alignment of two tokenizers' tokens by the bytes they stand for.

Wherever a token of both vocabularies ends at the same byte, a group of tokens
ends.  A text is aligned in byte ranges, each by itself.  A range gives a fragment:
tokens before its first common end, whole groups, and tokens after its last one.
Fragments are joined associatively, so that Spark combines those of a long text in
a tree, a few at a time.
"""

from __future__ import annotations

import os
import re
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelsight.llm.byte_bpe import tokenizer_file
from parcelsight.llm.common import read_documents, stored
from parcelsight.llm.token_ids import byte_lengths, byte_tokens, piece_tokens

DEFAULT_PIECES = "piece_bpe_32k.model"

# Characters in one range; longer texts are aligned in several.
RANGE_CHARS = 1 << 16

# Characters whose alignment a task gathers before it hands it on.
OUTPUT_CHARS = 1 << 19

# Fragments that one step of the tree joins.
FAN_IN = 8

# Places where each tokenizer certainly starts a new token.
_BYTE_START = re.compile(r"(?<=\S)[ \t-\r]")
_PIECE_START = re.compile(r"(?<=[^ ]) ")


class Tokens(NamedTuple):
    """Ids of both vocabularies in a stretch of text, and the bytes where they end."""
    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def part(self, a: slice, b: slice) -> Tokens:
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def followed_by(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(pair) for pair in zip(self, other)))


class Fragment(NamedTuple):
    """The alignment of a stretch of text.  ``groups`` writes whole groups as
    ``a1,a2|b1;``; ``links`` has the last two ids of each, ``a << 32 | b``."""
    intact: bool      # whether the tokens stand for the very text
    n_a: int
    n_b: int
    has_end: bool     # whether tokens of both end together anywhere; the text's start counts too
    head: Tokens
    groups: str
    links: np.ndarray
    tail: Tokens


class _Labels(dict):
    """What is written for an id: code 4 * id, + 1 if it is the last ``a`` of a
    group, + 2 for a ``b``, + 3 for the last one."""

    def __missing__(self, code: int) -> str:
        label = self[code] = f"{code >> 2}{',|,;'[code & 3]}"
        return label


_LABELS = _Labels()


def aligned(tokens: Tokens, starts_group: bool, intact: bool = True) -> Fragment:
    """Group tokens by common ends.  What precedes the first common end is a whole
    group only if the tokens start one."""
    a_last = np.flatnonzero(np.isin(tokens.a_ends, tokens.b_ends, assume_unique=True))
    b_last = np.flatnonzero(np.isin(tokens.b_ends, tokens.a_ends, assume_unique=True))
    counts = intact, len(tokens.a), len(tokens.b)
    nothing, no_links = tokens.part(slice(0), slice(0)), np.empty(0, np.int64)
    if not len(a_last):
        return Fragment(*counts, starts_group, nothing if starts_group else tokens, "", no_links, tokens if starts_group else nothing)
    a_from, b_from = (0, 0) if starts_group else (a_last[0] + 1, b_last[0] + 1)
    a_to, b_to = a_last[-1] + 1, b_last[-1] + 1
    head = tokens.part(slice(a_from), slice(b_from))
    tail = tokens.part(slice(a_to, None), slice(b_to, None))
    whole = tokens.part(slice(a_from, a_to), slice(b_from, b_to))
    if not starts_group:
        a_last, b_last = a_last[1:] - a_from, b_last[1:] - b_from
    # Every group's a come first, then its b.
    a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    a_codes, b_codes = whole.a * 4, whole.b * 4 + 2
    a_codes[a_last] += 1
    b_codes[b_last] += 1
    codes = np.empty(len(a_codes) + len(b_codes), np.int64)
    codes[np.arange(len(a_codes)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = a_codes
    codes[np.arange(len(b_codes)) + np.repeat(a_last + 1, b_sizes)] = b_codes
    groups = "".join(map(_LABELS.__getitem__, codes.tolist()))
    return Fragment(*counts, True, head, groups, whole.a[a_last] << 32 | whole.b[b_last], tail)


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches; associative."""
    between = aligned((left.tail if left.has_end else left.head).followed_by(right.head), left.has_end)
    return Fragment(
        left.intact and right.intact, left.n_a + right.n_a, left.n_b + right.n_b,
        left.has_end or between.has_end,
        left.head if left.has_end else between.head,
        left.groups + between.groups + right.groups,
        np.concatenate([left.links, between.links, right.links]),
        right.tail if right.has_end else between.tail)


class Aligner:
    """Two vocabularies, read once in each Python worker."""

    def __init__(self, a_path: str, b_path: str):
        self.sides = [(v, byte_lengths(v.token_bytes)) for v in (byte_tokens(a_path), piece_tokens(b_path))]

    def fragment(self, texts: tuple[str, str], starts: tuple[int, int], first: bool) -> Fragment:
        """Align the stretches that the two vocabularies have of one range; they
        start at these bytes of the text."""
        found, intact = [], True
        for (vocabulary, lengths), text, start in zip(self.sides, texts, starts):
            ids = vocabulary.plain_ids(text) if text else []
            intact = intact and b"".join(map(vocabulary.token_bytes.__getitem__, ids)) == text.encode()
            ids = np.array(ids, np.int64)
            found += [ids, start + np.cumsum(lengths[ids])]
        tokens = Tokens(*found)
        return aligned(tokens if intact else tokens.part(slice(0), slice(0)), first, intact)


def ranges(text: str, size: int = RANGE_CHARS) -> list[tuple[int, str, int, str, int]]:
    """A blank and the text in ranges of about ``size`` characters: number, and for
    each vocabulary the stretch that starts in the range and its first byte."""
    text, rows, at = " " + text, [], [(0, 0), (0, 0)]
    for number, end in enumerate(range(size, len(text) + size, size)):
        row = [number]
        for side, pattern in enumerate((_BYTE_START, _PIECE_START)):
            start, first_byte = at[side]
            found = pattern.search(text, max(end, start)) if end < len(text) else None
            stop = found.start() if found else len(text)
            row += [text[start:stop], first_byte]
            at[side] = stop, first_byte + len(text[start:stop].encode())
        rows.append(tuple(row))
    return rows


_OPEN = "struct<a:array<long>,a_ends:array<long>,b:array<long>,b_ends:array<long>>"
_FRAGMENT = (f"doc_id long, row long, node int, intact boolean, n_a long, n_b long, has_end boolean, head {_OPEN}, "
             f"groups string, links array<long>, tail {_OPEN}")
_ARROW_OPEN = pa.struct([(name, pa.list_(pa.int64())) for name in Tokens._fields])
_ARROW_FRAGMENT = pa.schema([
    ("doc_id", pa.int64()), ("row", pa.int64()), ("node", pa.int32()), ("intact", pa.bool_()), ("n_a", pa.int64()),
    ("n_b", pa.int64()), ("has_end", pa.bool_()), ("head", _ARROW_OPEN), ("groups", pa.string()),
    ("links", pa.list_(pa.int64())), ("tail", _ARROW_OPEN)])


def _to_row(fragment: Fragment, **keys) -> dict:
    return keys | fragment._asdict() | {"head": fragment.head._asdict(), "tail": fragment.tail._asdict()}


def _from_row(row: dict) -> Fragment:
    read = lambda tokens: Tokens(*(np.array(tokens[name], np.int64) for name in Tokens._fields))
    values = {name: row[name] for name in Fragment._fields}
    return Fragment(**values | {"head": read(row["head"]), "tail": read(row["tail"]), "links": np.array(row["links"], np.int64)})


def _range_fragments(a_path: str, b_path: str):
    def align(batches):
        aligner = Aligner(a_path, b_path)
        for batch in batches:
            for row in batch.to_pylist():
                fragment = aligner.fragment((row["a_text"], row["b_text"]), (row["a_start"], row["b_start"]), row["node"] == 0)
                keys = {name: row[name] for name in ("doc_id", "row", "node")}
                yield pa.RecordBatch.from_pylist([_to_row(fragment, **keys)], _ARROW_FRAGMENT)
    return align


def _join_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda row: row["node"])
    whole = reduce(joined, map(_from_row, rows))
    return pa.Table.from_pylist([_to_row(whole, doc_id=rows[0]["doc_id"], row=rows[0]["row"], node=rows[0]["node"] // FAN_IN)],
                                _ARROW_FRAGMENT)


_ALIGNED = "doc_id long, n_a long, n_b long, groups string, links array<long>"
_ARROW_ALIGNED = pa.schema([("doc_id", pa.int64()), *((name, _ARROW_FRAGMENT.field(name).type) for name in ("n_a", "n_b", "groups", "links"))])


def _whole_texts(a_path: str, b_path: str):
    def align(batches):
        aligner = Aligner(a_path, b_path)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                found = aligner.fragment((" " + text,) * 2, (0, 0), True) if text else None
                rows.append({"doc_id": doc_id, "n_a": found.n_a, "n_b": found.n_b, "groups": found.groups[:-1], "links": found.links}
                            if found and found.intact else {"doc_id": doc_id, "n_a": 0, "n_b": 0, "groups": "", "links": []})
                size += len(text or "")
                if size > OUTPUT_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW_ALIGNED)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _ARROW_ALIGNED)
    return align


def aligned_documents(documents: DataFrame, a_path: str, b_path: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """The aligned tokens of every document: doc_id, n_a, n_b, groups
    (``a1,a2|b1;a3|b2,b3``) and links (of each group the last two ids, a << 32 | b).

    Null and empty texts have no tokens, nor have texts that a vocabulary alters.
    Each row of a repeated document or doc_id gives a row.
    """
    size = F.coalesce(F.char_length("text"), F.lit(0))
    short = documents.where(size < range_chars).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _whole_texts(a_path, b_path), _ALIGNED)

    long = documents.where(size >= range_chars)
    cut = F.udf(lambda text: ranges(text, range_chars),
                "array<struct<node:int,a_text:string,a_start:long,b_text:string,b_start:long>>")
    pieces = long.select("doc_id", F.monotonically_increasing_id().alias("row"), cut("text").alias("ranges"))
    pieces = pieces.select("doc_id", "row", F.inline("ranges"))
    nodes = long.agg(F.max(size)).first()[0] or 0
    nodes = nodes // range_chars + 1
    fragments = pieces.repartition("row", "node").mapInArrow(_range_fragments(a_path, b_path), _FRAGMENT)
    while nodes > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("node") / FAN_IN)).applyInArrow(_join_group, _FRAGMENT)
        nodes = -(-nodes // FAN_IN)
    kept = lambda column, otherwise: F.when(F.col("intact"), column).otherwise(otherwise)
    return short.unionByName(fragments.select(
        "doc_id", kept(F.col("n_a"), F.lit(0)).alias("n_a"), kept(F.col("n_b"), F.lit(0)).alias("n_b"),
        kept(F.rtrim("groups", F.lit(";")), F.lit("")).alias("groups"), kept(F.col("links"), F.array().cast("array<long>")).alias("links")))


def link_counts(links: DataFrame) -> DataFrame:
    """How often each two ids are linked, and whether no other partner of the b id is
    linked to it more often: link, n, best.

    Of two tokens that end together one is the end of the other.  So the
    vocabularies bound the number of rows, whatever the size of the corpus.
    """
    counts = links.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    b_id = F.col("link").bitwiseAND(0xFFFFFFFF).alias("b")
    most = counts.groupBy(b_id).agg(F.max("n").alias("most"))
    return counts.withColumn("b", b_id).join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def _link_totals(counts: pa.Table):
    """A function that sums up the counts of each list of links."""
    counts = counts.sort_by("link")
    known, n, best = (counts[name].to_numpy() for name in ("link", "n", "best"))

    def totals(links: pa.Array) -> pa.Array:
        rows = []
        for found in links:
            places = np.searchsorted(known, found.values.to_numpy())
            rows.append({"n_best": int(best[places].sum()), "count_sum": int(n[places].sum())})
        return pa.array(rows, pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())]))
    return totals


def with_link_totals(aligned_rows: DataFrame, links: Column) -> DataFrame:
    """The rows with ``totals``: how many of their links are the best of their b id,
    and the sum of their links' counts over all rows."""
    counts = link_counts(aligned_rows.select(links.alias("links"))).toArrow()
    return aligned_rows.withColumn("totals", F.arrow_udf(_link_totals(counts), "n_best long, count_sum long")(links))


def documents_aligned(spark, folder: str) -> DataFrame:
    """Align the byte-level and the sentencepiece tokens of every document of a
    corpus folder; count the links, and digest the groups."""
    b_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECES)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = stored(aligned_documents(read_documents(spark, folder), tokenizer_file(), b_path)
                  .select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256")), "aligned")
    n_links = F.size("links").cast("long")
    return with_link_totals(rows, F.col("links")).select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "totals.*", "groups_sha256")
