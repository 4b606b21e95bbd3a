"""Pack token sequences without changing the order of documents.

The documents of a task follow each other as one stream of tokens, which is cut
into sequences.  A cut costs nothing between documents, a little after a sentence
and more within one; tokens of padding cost one each.  Dynamic programming finds
the cheapest cuts: the best start of a sequence that ends at a given place is the
head of a queue that keeps only starts which may still become the best.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.llm.byte_bpe import tokenizer_file
from parcelsight.llm.common import read_documents
from parcelsight.llm.token_ids import byte_tokens

SEQUENCE_TOKENS = 2048
END_ID = 1

# Cost of a cut within a document, in tokens of padding.
SENTENCE_CUT = 16
INNER_CUT = 64

# A sentence longer than this may be cut after every so many tokens.
LONG_SENTENCE = 64

# Tokens that are planned at once; bounds a task's memory (one document may be longer).
BLOCK_TOKENS = 1 << 20


@lru_cache(maxsize=2)
def _sentence_marks(path: str) -> tuple[np.ndarray, np.ndarray]:
    """For each id, whether it may end a sentence and whether white space starts it."""
    token_bytes = byte_tokens(path).token_bytes
    marks = np.zeros((2, max(max(token_bytes), END_ID) + 1), bool)
    for i, token in token_bytes.items():
        marks[:, i] = token.rstrip(b"\"')").endswith((b".", b"!", b"?", b":", b"\n")), token[:1].isspace()
    return marks[0], marks[1]


def possible_cuts(ids: np.ndarray, ends: np.ndarray, marks: tuple[np.ndarray, np.ndarray],
                  capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of documents that end at ``ends`` may be cut, the start
    included, and what each cut costs."""
    may_end, starts_blank = marks
    sentences = 1 + np.flatnonzero(may_end[ids[:-1]] & starts_blank[ids[1:]])
    known = np.union1d(np.r_[0, ends], sentences)
    # Long sentences in steps, and every place near the end of the stream, where
    # the last tokens must fill sequences of several sizes.
    extra = (np.diff(known) - 1) // min(LONG_SENTENCE, capacity)
    steps = np.arange(1, extra.sum() + 1) - np.repeat(np.cumsum(extra) - extra, extra)
    inner = np.repeat(known[:-1], extra) + steps * min(LONG_SENTENCE, capacity)
    places = np.union1d(np.union1d(known, inner), np.arange(max(0, len(ids) - capacity), len(ids)))
    costs = np.full(len(places), INNER_CUT)
    costs[np.searchsorted(places, sentences)] = SENTENCE_CUT
    costs[np.searchsorted(places, np.r_[0, ends])] = 0
    return places, costs


def cheapest_cuts(places: np.ndarray, costs: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The places, first and last included, that cut the stream into sequences of
    at most ``capacity`` tokens with the least padding and cutting costs.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    exact = defaultdict(list)  # for an end, the starts of sequences that need no padding
    size = 1
    while size < capacity:
        starts = np.searchsorted(places, places - size)
        for end in np.flatnonzero(places[starts] == places - size).tolist():
            exact[end].append(int(starts[end]))
        size *= 2
    at, costs = places.tolist(), costs.tolist()
    total, previous = [0] * len(at), [0] * len(at)
    queue = deque([0])
    for end in range(1, len(at)):
        here = at[end]
        while here - at[queue[0]] > capacity:
            queue.popleft()
        start = queue[0]
        least = total[start] + at[start] + capacity - here
        for other in exact.get(end, ()):
            if total[other] < least:
                start, least = other, total[other]
        total[end], previous[end] = least + costs[end], start
        value = total[end] + here
        while queue and total[queue[-1]] + at[queue[-1]] >= value:
            queue.pop()
        queue.append(end)
    chosen = [len(at) - 1]
    while chosen[-1]:
        chosen.append(previous[chosen[-1]])
    return places[chosen[::-1]]


_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
_ARROW_PIECES = pa.schema([(column.split()[0], pa.int64()) for column in _PIECES.split(", ")])


def _packed_block(doc_ids: list, documents: list[np.ndarray], marks, capacity: int, first_sequence: int) -> pa.RecordBatch:
    """The pieces of some documents, packed by themselves."""
    ids = np.concatenate(documents)
    ends = np.cumsum([len(d) for d in documents])
    cuts = cheapest_cuts(*possible_cuts(ids, ends, marks, capacity), capacity)
    edges = np.union1d(cuts, ends)
    begins, lengths = edges[:-1], np.diff(edges)
    document = np.searchsorted(ends, begins, side="right")
    sequence = np.searchsorted(cuts, begins, side="right") - 1
    sizes = np.diff(ends, prepend=0)
    checks = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), edges[1:].tolist())]
    return pa.RecordBatch.from_arrays([
        pa.array(doc_ids, pa.int64()).take(pa.array(document)), pa.array(begins - (ends - sizes)[document]), pa.array(lengths),
        pa.array(checks, pa.int64()), pa.array(sizes[document]), pa.array(first_sequence + sequence),
        pa.array(begins - cuts[sequence])], schema=_ARROW_PIECES)


def _pack(path: str, capacity: int, end_id: int):
    def pack(batches):
        encode, marks = byte_tokens(path).ids, _sentence_marks(path)
        sequence = TaskContext.get().partitionId() << 40
        doc_ids, documents, tokens = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                documents.append(np.array(encode(text.as_py() or "") + [end_id], np.uint32))
                tokens += len(documents[-1])
                if tokens >= BLOCK_TOKENS:
                    yield _packed_block(doc_ids, documents, marks, capacity, sequence)
                    sequence += tokens  # more than the block's sequences
                    doc_ids, documents, tokens = [], [], 0
        if documents:
            yield _packed_block(doc_ids, documents, marks, capacity, sequence)
    return pack


def packed_in_order(documents: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Where each piece of every document lies in the packed sequences: doc_id,
    start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Documents keep the order in which the table is read; nothing is shuffled.  A
    null or empty text is a single end token.  Repeated rows and doc_ids are packed
    once for each row; an empty table gives no rows.  Of equally cheap starts of a
    sequence the earliest in the queue is taken, so results do not vary.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack(path, capacity, end_id), _PIECES)


def documents_packed_in_order(spark, folder: str) -> DataFrame:
    """Pack every document of a corpus folder, in order, into sequences of up to
    2048 tokens."""
    return packed_in_order(read_documents(spark, folder), tokenizer_file())
