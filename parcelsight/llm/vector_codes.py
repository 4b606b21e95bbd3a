"""Compress vectors to short codes: each part of a vector becomes the number of the
nearest entry in that part's codebook.

Space is divided into coarse cells.  For each cell that occurs, a task remembers the
entries that can be nearest to some point of it: those whose least distance to the
cell does not exceed another entry's greatest.  Only these are compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.llm.common import mixed, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6

# Components become integers at this scale, rounded down.
SCALE = 4096

# Cells that a task remembers for each part before it starts afresh.
MEMO_CELLS = 1 << 13

# Vectors compared at once inside a task.
SLICE_ROWS = 8192


def _integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finite vectors as packed 32-bit integers; others are left out."""
    for batch in batches:
        vectors = batch.column("vector")
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(lengths)
        faults = np.r_[0, np.cumsum(~np.isfinite(values))]
        kept = vectors.is_valid().to_numpy(zero_copy_only=False) & (faults[ends] == faults[ends - lengths])
        # Squared distances of a whole vector must fit in 64 bits.
        limit = 1 << (30 - math.ceil(math.log2(max(lengths.max(initial=1), 8)) / 2))
        with np.errstate(invalid="ignore"):
            packed = np.clip(np.floor(values * SCALE), -limit, limit - 1)
        packed = np.where(np.isfinite(packed), packed, 0).astype("<i4")
        rows = [packed[end - n:end].tobytes() if k else None for end, n, k in zip(ends.tolist(), lengths.tolist(), kept.tolist())]
        columns = [batch.column("vec_id"), batch.column("label"), pa.array(rows, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector"]).filter(pa.array(kept))


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the vector as packed integers, for every usable vector."""
    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector")).mapInArrow(
        _integers, f"vec_id long, label {label}, vector binary")


def _in_parts(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors by row, part and component; missing last components are zero."""
    rows = [v.as_py().ljust(4 * width * PARTS, b"\0") for v in vectors]
    return np.frombuffer(b"".join(rows), "<i4").reshape(len(rows), PARTS, width).astype(np.int64)


class Codebook:
    """The entries of one part, with the cells met so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # A quarter to half of the entries' spread: large enough for cells to
        # recur, small enough to tell entries apart.
        self.cell_bits = max(1, int(entries.std()).bit_length() - 1) if entries.size else 1
        self.factors = mixed(np.arange(1, entries.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
        self.cells: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries no other one beats everywhere in it."""
        low = (cells << self.cell_bits)[:, None, :]
        high = low + (1 << self.cell_bits) - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        return least <= greatest.min(1, keepdims=True)

    def _remembered(self, points: np.ndarray) -> np.ndarray:
        """For each point, which entries may be the nearest."""
        cells = points >> self.cell_bits
        keys = (cells.astype(np.uint64) * self.factors).sum(1, dtype=np.uint64)
        keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
        found, keys = cells[first], keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.cells]
        if new:
            if len(self.cells) > MEMO_CELLS:
                self.cells, new = {}, range(len(keys))
            self.cells |= zip([keys[i] for i in new], zip(found[new], self.candidates(found[new])))
        known = [self.cells[key] for key in keys]
        masks = np.array([mask for _, mask in known])[place]
        # Cells may share a hash; then all entries are compared.
        masks[(np.array([cell for cell, _ in known])[place] != cells).any(1)] = True
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the first of equally near ones, and its
        squared distance."""
        if not len(points):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        point, entry = np.nonzero(self._remembered(points))
        distance = ((points[point] - self.entries[entry]) ** 2).sum(1)
        starts = np.searchsorted(point, np.arange(len(points)))
        least = np.minimum.reduceat(distance, starts)
        hits = np.flatnonzero(distance == least[point])
        _, first = np.unique(point[hits], return_index=True)
        return entry[hits[first]], least


def _assigned(batches, codebooks: np.ndarray):
    """Slices of the batches with each row's parts, entries and squared distances."""
    books = [Codebook(entries) for entries in codebooks]
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(start, SLICE_ROWS)
            parts = _in_parts(rows.column("vector"), codebooks.shape[2])
            found = [book.nearest(parts[:, p]) for p, book in enumerate(books)]
            yield rows, parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _entry_sums(codebooks: np.ndarray):
    """What a task adds to each entry: component sums, and counts after them."""
    def sums(batches):
        parts_n, entries_n, width = codebooks.shape
        totals = np.zeros((parts_n * entries_n, width + 1), np.int64)
        for _, parts, entries, _ in _assigned(batches, codebooks):
            for p in range(parts_n):
                rows = np.concatenate([parts[:, p], np.ones((len(parts), 1), np.int64)], 1)
                np.add.at(totals, p * entries_n + entries[:, p], rows)
        yield pa.RecordBatch.from_pydict({"place": np.arange(totals.size), "total": totals.ravel()})
    return sums


def train_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for packed integer vectors, by part, entry and component.

    They start as the vectors of the smallest vec_ids (nulls last, equal ids by
    vector).  Each round moves every entry to the mean of its parts, rounded down.
    Fewer vectors than entries give fewer entries.
    """
    first = [r[0] for r in vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()]
    length = (vectors.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 4
    width = -(-length // PARTS)
    codebooks = _in_parts(pa.array(first, pa.binary()), width).transpose(1, 0, 2)
    for _ in range(rounds if codebooks.size else 0):
        sums = vectors.select("vector").mapInArrow(_entry_sums(codebooks), "place long, total long")
        totals = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
        for place, total in sums.groupBy("place").agg(F.sum("total")).collect():
            totals.flat[place] = total
        counts = totals[..., -1:]
        codebooks = np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), codebooks)
    return codebooks


def encoded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits a part) and error (squared distance) of
    packed integer vectors."""
    def encode(batches):
        for rows, _, entries, distances in _assigned(batches, codebooks):
            digits = entries.astype(np.uint8).tobytes().hex()
            codes = [digits[i:i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), pa.array(codes, pa.string()),
                                              pa.array(distances.sum(1))], ["vec_id", "label", "code", "error"])
    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def codebook_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed(vectors: DataFrame) -> DataFrame:
    """Codes and errors of the vectors in ``embedding``, with each label's total
    error and a digest of the codebooks.

    Null vectors and those with a null or non-finite component are left out.
    Shorter vectors count as ending in zeros.  Components too large for squared
    distances of 64 bits are cut to the largest that fit (64 components: 32,768).
    Repeated rows and vec_ids are coded once for each row; an empty table gives no rows.
    """
    packed = stored(integer_vectors(vectors), "vectors")
    codebooks = train_codebooks(packed)
    rows = stored(encoded(packed, codebooks), "codes")
    errors = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def embeddings_compressed(spark, folder: str) -> DataFrame:
    """Compress every vector of a corpus folder."""
    return compressed(spark.read.parquet(f"{folder}/embeddings.parquet"))
