"""Reading corpora, slicing Arrow batches and storing intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parcelsight.session import shared_dir

# Words are runs of anything but ASCII white space.
SPACE_CLASS = r"\x20\x09-\x0D"

_IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])

# Words are hashed in blocks of so many bytes of text (a longer word is one block).
HASH_BLOCK = 1 << 18

_BYTE_KEYS = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)
_BYTE_FACTOR = 0x9E3779B97F4A7C15

# Texts handled at once inside a task, in characters (one text may be longer).
SLICE_CHARS = 4_000_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order (null: empty), in lists of bounded total length."""
    part, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if part and size + len(text) > SLICE_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values, one to one, with every bit depending on higher ones."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def word_edges(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a UTF-8 text starts and ends."""
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(_IS_SPACE[np.frombuffer(raw, np.uint8)], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte factor's powers and their inverses, modulo 2^64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, factor, np.uint64)])
                 for factor in (_BYTE_FACTOR, pow(_BYTE_FACTOR, -1, 1 << 64)))


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text.

    Every byte counts by its place; a word's polynomial is the difference of two
    running sums, moved to the place zero."""
    starts, ends = word_edges(raw)
    blocks = sorted({*np.searchsorted(starts, np.arange(0, len(raw), HASH_BLOCK)).tolist(), len(starts)})
    hashes = np.empty(len(starts), np.uint64)
    for first, last in pairwise(blocks):
        base, end = int(starts[first]), int(ends[last - 1])
        size = end - base
        powers, inverses = _powers(max(2 * HASH_BLOCK, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[np.frombuffer(raw, np.uint8, size, base)] * powers[:size], out=sums[1:])
        begin = starts[first:last] - base
        hashes[first:last] = (sums[ends[first:last] - base] - sums[begin]) * inverses[begin]
    return mixed(hashes)


def stored(frame: DataFrame, name: str, **options: str | int) -> DataFrame:
    """``frame`` written to the shared folder and read back, so that it is
    computed once and survives lost executors.  The files stay there, as later
    reads of the result need them.  ``options`` are those of the Parquet writer."""
    spark = frame.sparkSession
    path = f"{shared_dir(spark)}/corpus-{name}-{uuid.uuid4().hex}"
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
