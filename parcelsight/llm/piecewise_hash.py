"""Context-triggered piecewise hashes: fingerprints that survive local edits.

A rolling hash over seven bytes decides where a text is cut, so an edit changes
only the chunks it touches.  A fingerprint holds the block size and a two-letter
code for each chunk, at this block size and at twice it.  Two fingerprints are
compared at a block size they share, by the edit distance of their codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.llm.common import read_documents

ROLL_BYTES = 7
SMALLEST_BLOCK = 8
CHUNKS = 64
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

# Target rows of one range of neighbouring documents.
RANGE_ROWS = 20_000


def fingerprint(text: str) -> str:
    """``block:codes:codes``, empty codes for an empty text."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8).astype(np.uint32)
    rolled = np.zeros(len(data), np.uint32)
    for back in range(min(ROLL_BYTES, len(data))):
        rolled[back:] = rolled[back:] * np.uint32(0x01000193) + data[:len(data) - back]
    rolled = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    rolled ^= rolled >> np.uint32(13)
    block = SMALLEST_BLOCK
    while block * CHUNKS < len(data):
        block *= 2
    cuts = np.flatnonzero(rolled & np.uint32(block - 1) == 0)
    while len(cuts) < CHUNKS // 4 and block > SMALLEST_BLOCK:
        block //= 2
        cuts = np.flatnonzero(rolled & np.uint32(block - 1) == 0)
    return f"{block}:{_codes(raw, cuts)}:{_codes(raw, cuts[rolled[cuts] & np.uint32(2 * block - 1) == 0])}"


def _codes(raw: bytes, cuts: np.ndarray) -> str:
    ends = [*(cuts + 1).tolist()]
    if not ends or ends[-1] < len(raw):
        ends.append(len(raw))
    codes, start = [], 0
    for end in ends if raw else ():
        code = xxhash.xxh32_intdigest(raw[start:end])
        codes.append(LETTERS[code & 63] + LETTERS[code >> 6 & 63])
        start = end
    return "".join(codes)


def _common(one: list[str], two: list[str]) -> int:
    """The length of the longest common subsequence, one bit per code."""
    places: dict[str, int] = {}
    for i, code in enumerate(one):
        places[code] = places.get(code, 0) | 1 << i
    full = row = (1 << len(one)) - 1
    for code in two:
        hit = row & places.get(code, 0)
        row = (row + hit | row - hit) & full
    return len(one) - row.bit_count()


def likeness(one: str, two: str) -> float:
    """1 minus the share of codes to insert or delete, at the best common block
    size; 0 if the block sizes are too far apart or a text is empty."""
    if one == two:
        return 1.0
    (a, *a_codes), (b, *b_codes) = one.split(":"), two.split(":")
    best = 0.0
    for i, x in enumerate(a_codes):
        for j, y in enumerate(b_codes):
            if int(a) << i == int(b) << j and x and y:
                x_codes, y_codes = ([c[k:k + 2] for k in range(0, len(c), 2)] for c in (x, y))
                best = max(best, 2 * _common(x_codes, y_codes) / (len(x_codes) + len(y_codes)))
    return best


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document against its edited text and the next one in its range; the
    range's rows come sorted, a guest from the next range last."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    before, rows = None, []
    for batch in batches:
        for home, guest, doc_id, value in zip(*(batch.column(i) for i in range(4))):
            home, text = home.as_py(), value.as_py() or ""
            current = (home, doc_id.as_py(), text, fingerprint(text))
            if before and before[0] == home:
                _, known, old, print_ = before
                half = len(old) // 2
                edited = old[:len(old) - half] + text[:half]
                edited_print = fingerprint(edited)
                rows.append((known, len(old), hashlib.sha256(edited.encode()).hexdigest(), print_, edited_print,
                             likeness(print_, edited_print), likeness(print_, current[3])))
            before = None if guest.as_py() else current
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
            rows = []


def compared(documents: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose second half (rounded
    down) is replaced by the start of the next document by doc_id, with likenesses.

    Documents are dealt to ranges of doc_id; the first document of each range also
    visits the range before, and the very first one the last.  Null texts count as
    empty; null doc_ids come first; rows with one doc_id are ordered by their text.
    """
    rows = documents.select("doc_id", "text")
    parts = max(1, -(-rows.count() // range_rows))
    edges = rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = np.array(sorted({int(e) for e in edges}), np.int64)

    def range_of(ids: pa.Array) -> pa.Array:
        values = ids.fill_null(-1 << 63).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, values, side="right").astype(np.int32))

    rows = rows.select(F.arrow_udf(range_of, "int")("doc_id").alias("home"), "doc_id", "text")
    # One row for each range: where it starts, and which range comes before it.
    order = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    firsts = sorted((r["home"], *r["first"]) for r in rows.groupBy("home").agg(F.min(order).alias("first")).collect())
    visits = [(firsts[i - 1][0], doc_id, digest) for i, (_, doc_id, digest) in enumerate(firsts)]
    guests = rows.sparkSession.createDataFrame(visits, "visits int, first_id long, digest long")
    same = rows["doc_id"].eqNullSafe(guests["first_id"]) & (F.xxhash64("text") == guests["digest"])
    stays = F.struct("home", F.lit(False).alias("guest"))
    goes = F.struct(F.col("visits").alias("home"), F.lit(True).alias("guest"))
    dealt = rows.join(F.broadcast(guests), same, "left").select(
        F.explode(F.array(stays, goes)).alias("at"), "doc_id", "text").where("at.home IS NOT NULL")
    return (dealt.select("at.home", "at.guest", "doc_id", "text").repartitionById(len(bounds) + 1, F.col("home"))
            .sortWithinPartitions("home", "guest", "doc_id", F.xxhash64("text"))
            .mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
                                  " edited_fingerprint string, near_edited double, near_next double"))


def documents_compared(spark, folder: str) -> DataFrame:
    """Fingerprints and likenesses for every document of a corpus folder."""
    return compared(read_documents(spark, folder))
