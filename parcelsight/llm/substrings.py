"""Exact removal of repeated 20-word windows behind a count-min prefilter.

First pass: every window is represented by its anchor, the lowest-hashed run of
eight words inside it.  Tasks count anchors in sparse count-min sketches, which
are merged cell by cell.  As equal windows have equal anchors, the merged sketch
never underestimates a window.  The sketch is so wide that one row is enough, and
only its repeated cells are kept, as a bit filter that grows with their number.
Second pass: only windows estimated to repeat are grouped, by a 96-bit hash of
their words.  No repeated window is lost; about one in forty unique ones gets through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.llm.common import SPACE_CLASS, mixed, read_documents, word_edges, word_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 8

# The sketch has 2^32 cells in each of so many segments; only cells met are stored.
SEGMENT_BITS = 10

# Size of the filter that every task gets, for each repeated cell.
FILTER_BITS = 12

LOW_HALF = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)

HASH_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def run_hashes(words: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """Polynomial hashes of all runs of ``length`` words, by doubling."""
    result, have, power = None, 0, np.array([factor])  # an array wraps silently
    block, size = words, 1
    while True:
        if length & size:
            if result is None:
                result, have = block, size
            else:
                n = len(words) - have - size + 1
                result = result[:n] * power + block[have:have + n]
                have += size
        if size * 2 > length:
            return result
        n = len(words) - 2 * size + 1
        block = block[:n] * power + block[size:size + n]
        power, size = power * power, size * 2


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    rest = width - size
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def _anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and the anchors at distinct places."""
    runs = mixed(run_hashes(words, ANCHOR_WORDS, HASH_FACTORS[0]))
    reach = WINDOW_WORDS - ANCHOR_WORDS + 1
    windows = _sliding(runs, reach, np.minimum)
    padded = np.concatenate([np.zeros(reach - 1, np.uint64), windows, np.zeros(reach - 1, np.uint64)])
    return windows, runs[_sliding(padded, reach, np.maximum) == runs]


def _cells(anchors: np.ndarray) -> np.ndarray:
    """Each anchor's cell: the segment in the upper half, the place there in the lower.
    Anchors are minima, so only their lower bits are spread evenly."""
    segment = anchors & np.uint64((1 << SEGMENT_BITS) - 1)
    return segment << HALF | anchors >> np.uint64(SEGMENT_BITS) & LOW_HALF


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's cells by segment: (segment, cells met once, cells met again)."""
    waiting, size = [], 0

    def flush():
        cells, counts = np.unique(_cells(np.concatenate(waiting)), return_counts=True)
        segments, starts = np.unique(cells >> HALF, return_index=True)
        inner = (cells & LOW_HALF).astype("<u4")
        ends = [*starts[1:], len(cells)]
        once = [inner[a:b][counts[a:b] == 1].tobytes() for a, b in zip(starts, ends)]
        again = [inner[a:b][counts[a:b] > 1].tobytes() for a, b in zip(starts, ends)]
        return pa.RecordBatch.from_arrays([pa.array(segments.astype(np.int32)), pa.array(once, pa.binary()),
                                           pa.array(again, pa.binary())], ["segment", "once", "again"])

    for batch in batches:
        for value in batch.column(0):
            words = word_hashes((value.as_py() or "").encode())
            if len(words) >= WINDOW_WORDS:
                waiting.append(_anchors(words)[1])
                size += len(waiting[-1])
            if size > 1_500_000:
                yield flush()
                waiting, size = [], 0
    if waiting:
        yield flush()


def _places(cells: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for a cell in its segment's filter of ``size`` bits."""
    inner = cells & LOW_HALF
    return inner * size >> HALF, (inner * HASH_FACTORS[0] >> HALF) * size >> HALF


def _merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A filter of a segment's cells that were met twice or more."""
    once, again = [], []
    for batch in batches:
        for found, column in ((once, "once"), (again, "again")):
            found += [np.frombuffer(cells.as_py(), "<u4") for cells in batch.column(column)]
    cells, counts = np.unique(np.concatenate(once), return_counts=True)
    repeated = np.unique(np.concatenate([cells[counts > 1], *again])).astype(np.uint64)
    bits = np.zeros(8 * (len(repeated) * FILTER_BITS // 8 + 1), bool)
    for places in _places(repeated, np.uint64(len(bits))):
        bits[places] = True
    yield pa.RecordBatch.from_arrays(
        [pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())],
        ["segment", "bits"])


def repeated_anchors(documents: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The filter of all anchors met twice or more: its bits, and where each segment's
    bits start and how many they are."""
    parts = documents.select("text").mapInArrow(_sketch, "segment int, once binary, again binary")
    merged = parts.groupBy("segment").applyInArrow(_merge, "segment int, bits binary").collect()
    sizes = np.full(1 << SEGMENT_BITS, 8, np.uint64)
    starts = np.zeros(1 << SEGMENT_BITS, np.uint64)  # segments without cells share a first, empty byte
    end = 8
    for segment, bits in merged:
        starts[segment], sizes[segment] = end, 8 * len(bits)
        end += 8 * len(bits)
    return np.frombuffer(b"".join([b"\0", *(bits for _, bits in merged)]), np.uint8), starts, sizes


def _may_repeat(anchors: np.ndarray, known: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    bits, starts, sizes = known
    cells = _cells(anchors)
    segment = cells >> HALF
    one, two = (starts[segment] + place for place in _places(cells, sizes[segment]))
    return (bits[one >> np.uint64(3)] >> (one & np.uint64(7)).astype(np.uint8)
            & bits[two >> np.uint64(3)] >> (two & np.uint64(7)).astype(np.uint8) & 1) > 0


def _candidates(sketch):
    """Windows estimated to repeat: (h1, h2, doc_id, digest, start, length).

    Of equal windows in one slice only the first is sent on; the others are
    already known to repeat and leave as runs (h1 and h2 only spread them).
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush():
            # Earlier documents first; equal documents (same id and text) are one.
            waiting.sort(key=lambda w: (w[0] is not None, w[0] or 0, w[1]))
            h1, h2, start = (np.concatenate([w[i] for w in waiting]) for i in (2, 3, 4))
            doc = np.repeat(np.arange(len(waiting)), [len(w[2]) for w in waiting])
            order = np.lexsort((h2, h1))  # stable: earliest first among equals
            same = (h1[order][1:] == h1[order][:-1]) & (h2[order][1:] == h2[order][:-1])
            known = np.zeros(len(order), bool)
            known[order[1:][same]] = True
            ends = np.flatnonzero(np.r_[True, ~known[1:] | ~known[:-1] | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1), True])
            first, length = ends[:-1], np.diff(ends)
            ids = pa.array([w[0] for w in waiting], pa.int64()).take(pa.array(doc[first]))
            digests = np.array([w[1] for w in waiting], np.int64)[doc[first]]
            return pa.RecordBatch.from_arrays(
                [pa.array(h1[first].view(np.int64)), pa.array(h2[first].astype(np.uint32).view(np.int32)), ids, pa.array(digests),
                 pa.array(start[first].astype(np.int32)), pa.array(np.where(known[first], length, 0).astype(np.int32))],
                ["h1", "h2", "doc_id", "digest", "start", "length"])

        seen = set()
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = (value.as_py() or "").encode()
                words = word_hashes(raw)
                if len(words) < WINDOW_WORDS:
                    continue
                anchors = _anchors(words)[0]
                first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])  # neighbours mostly share theirs
                starts = np.flatnonzero(np.repeat(_may_repeat(anchors[first], sketch.value), np.diff(first, append=len(anchors))))
                digest = xxhash.xxh64_intdigest(raw) - (1 << 63)
                if not len(starts) or (doc_id, digest) in seen:
                    continue
                seen.add((doc_id, digest))
                waiting.append((doc_id, digest, *(mixed(run_hashes(words, WINDOW_WORDS, f))[starts] for f in HASH_FACTORS), starts))
                size += len(starts)
                if size > 700_000:
                    yield flush()
                    waiting.clear()
                    seen.clear()
                    size = 0
        if waiting:
            yield flush()
    return find


def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Texts without the words that the runs of windows cover."""
    rows = []
    for value, spans in zip(texts, runs):
        text, spans = value.as_py(), spans.as_py()
        raw = (text or "").encode()
        starts, ends = word_edges(raw)
        if not spans:
            rows.append({"kept_text": text, "n_words": len(starts), "n_removed": 0})
            continue
        covered = np.zeros(len(starts) + 1, np.int64)
        for span in spans:
            covered[span["start"]] += 1
            covered[span["start"] + span["length"] + WINDOW_WORDS - 1] -= 1
        gone = np.cumsum(covered) > 0
        edges = np.flatnonzero(np.diff(gone, prepend=False))
        places = np.append(starts, len(raw))
        parts, at = [], 0
        for first, end in zip(edges[::2], edges[1::2]):
            parts.append(raw[at:places[first]])
            at = places[end]
        rows.append({"kept_text": b"".join([*parts, raw[at:]]).decode(), "n_words": len(starts), "n_removed": int(gone.sum())})
    return pa.array(rows, pa.struct([("kept_text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def without_repeats(documents: DataFrame) -> DataFrame:
    """(document, removal) for every row: all its columns, and kept_text, n_words
    and n_removed.

    A word goes if it lies in a window of 20 words that also starts earlier: in
    a smaller doc_id (null first) or earlier in the document.  Kept words keep
    the white space before the next kept word.  Null texts stay null.  Rows equal
    in doc_id and text are one document and get the same result; texts that
    share a doc_id are ordered by a digest.
    """
    context = documents.sparkSession.sparkContext
    sketch = context.broadcast(repeated_anchors(documents))
    found = documents.select("doc_id", "text").mapInArrow(
        _candidates(sketch), "h1 long, h2 int, doc_id long, digest long, start int, length int")
    repeated = found.selectExpr(
        "doc_id", "digest", "start", "greatest(length, 1) AS length", "length > 0 AS known",
        "rank() OVER (PARTITION BY IF(length > 0, xxhash64(doc_id, start), h1), IF(length > 0, digest, h2), length > 0"
        " ORDER BY doc_id, digest, start) > 1 AS later").where("known OR later")
    runs = repeated.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", "length")).alias("runs"))
    digest = F.arrow_udf(_text_digest, "long")
    rows = documents.select(F.struct("*").alias("document"), digest("text").alias("text_digest"))
    same = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("text_digest") == F.col("digest"))
    cut = F.arrow_udf(_cut, "kept_text string, n_words long, n_removed long")
    return rows.join(runs, same, "left").select("document", cut("document.text", "runs").alias("removal"))


def _text_digest(texts: pa.Array) -> pa.Array:
    return pa.array([xxhash.xxh64_intdigest(t.as_py() or "") - (1 << 63) for t in texts], pa.int64())


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Word counts before and after removing repeats, and a digest of what stays,
    for every document of a corpus folder."""
    words = F.trim(F.regexp_replace(F.coalesce("removal.kept_text", F.lit("")), rf"[{SPACE_CLASS}]+", " "))
    return without_repeats(read_documents(spark, folder).select("doc_id", "text")).select(
        "document.doc_id", "removal.n_words", "removal.n_removed", F.sha2(words, 256).alias("kept_sha256"))
