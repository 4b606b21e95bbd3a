"""Log-probabilities of texts under a hashed, class-factored model.

A word is predicted in two factors.  Its class (a hash of its ending) follows a
maximum-entropy softmax over hashed features of the two words before: the last
word, the one before it (a skip feature) and both together.  Class counts of
every hashed history are gathered over all training text; gradient steps over
this table run on the cluster.

Within its class a word has features of its own: its pairs with the last word and
with the one before it, and the word alone.  Their weights are discounted shares
in closed form; what the discount frees goes to the next feature, so that the
words of a class always sum to one.

Tokens never travel one by one.  Texts are handled in slices of some megabytes; a
slice sends the sorted numbers of its distinct features, compressed, to the tasks
that count them, and gets back the counts in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelsight.llm.common import mixed, read_documents, stored

CLASSES = 64          # the last one holds only the end of a text
LAST_BUCKETS, SKIP_BUCKETS = 256, 32
HISTORIES = LAST_BUCKETS * SKIP_BUCKETS
FEATURES = LAST_BUCKETS + SKIP_BUCKETS + HISTORIES
GRADIENT_STEPS = 12
SMOOTHING = 0.1
DISCOUNT = 0.75       # taken from the count of every pair of words

# Text handled at once, in bytes (one text may be longer), and the text whose
# features are counted together.
SLICE_BYTES = 6_000_000
COUNTED_BYTES = 16_000_000

# What is counted: words by class, pairs with the last word and the one before it
# by that word and class, and histories with classes.  A feature's number holds its
# group in the bits above these, and in the lowest bit whether the text is held out.
WORD, LAST, SKIP, CELL = range(4)
GROUP_SHIFT = {WORD: 58, LAST: 26, SKIP: 26, CELL: 45}

# A stored slice is one large value: files are written, and read back, a few at a time.
FEW_AT_A_TIME = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1,
                 "parquet.enable.dictionary": "false"}

END = 0  # the key that stands for the end of a text


class _Keys:
    """64-bit keys of lower-cased words, which hold the class in their low bits."""

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words, known = (text or "").encode().lower().split(), self.known
        if len(known) > 250_000:
            known.clear()
        for word in set(words).difference(known):
            ending = xxhash.xxh32_intdigest(word[-3:]) % (CLASSES - 1)
            known[word] = (xxhash.xxh64_intdigest(word) >> 7 << 6 | ending) or 1 << 62
        keys = np.empty(len(words) + 1, np.int64)
        keys[:-1] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        keys[-1] = END
        return keys


def _classes(keys: np.ndarray) -> np.ndarray:
    return np.where(keys == END, CLASSES - 1, keys & 63)


def _feature_numbers(keys: np.ndarray, kind: int) -> np.ndarray:
    """Each token's number of one kind, from the keys of whole texts in a row.

    The end of a text also stands before the next one."""
    classes, shift = _classes(keys).astype(np.uint64), np.uint64(GROUP_SHIFT[kind])
    if kind == WORD:
        return classes << shift | keys.view(np.uint64) >> np.uint64(6) << np.uint64(1)
    last = np.r_[END, keys[:-1]]
    skip = np.where(last == END, END, np.r_[END, last[:-1]])
    if kind == CELL:
        history = (last >> 8 & LAST_BUCKETS - 1) * SKIP_BUCKETS + (skip & SKIP_BUCKETS - 1)
        return (history.view(np.uint64) * np.uint64(CLASSES) + classes) << shift
    group = mixed(mixed((last if kind == LAST else skip).view(np.uint64)) + classes)
    return group >> shift << shift | mixed(keys.view(np.uint64)) & np.uint64((1 << GROUP_SHIFT[kind]) - 2)


def _squeezed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte place by byte place."""
    return pa.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unsqueezed(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8) if size else np.empty(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").ravel()


def _starts(groups: np.ndarray) -> np.ndarray:
    """Whether each of the sorted values is the first of its kind."""
    return np.r_[True, groups[1:] != groups[:-1]][:len(groups)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows packed into slices, each one compressed Arrow table."""
    waiting, size = [], 0

    def packed():
        sink, table = pa.BufferOutputStream(), pa.Table.from_batches(waiting).combine_chunks()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        return pa.RecordBatch.from_arrays([pa.array([size]), pa.array([sink.getvalue().to_pybytes()])], ["size", "texts"])

    for batch in batches:
        for first in range(0, len(batch), 50):
            waiting.append(batch.slice(first, 50))
            size += pc.sum(pc.binary_length(waiting[-1]["text"])).as_py() or 0
            if size >= SLICE_BYTES:
                yield packed()
                waiting, size = [], 0
    if waiting:
        yield packed()


def _unpacked(texts: pa.Scalar, keys_of: _Keys) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A slice's rows, the keys of all its tokens, and how many each row has."""
    table = pa.ipc.open_stream(texts.as_buffer()).read_all()
    keys = [keys_of(text.as_py()) for text in table["text"]]
    return table, np.concatenate(keys), np.fromiter(map(len, keys), np.int64, len(keys))


def _requests(part_bits: int):
    """The distinct features of each slice with their counts in training texts (0:
    in held-out texts only), dealt by their highest bits."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = _Keys()
        for batch in batches:
            for number, texts in zip(batch["slice"], batch["texts"]):
                table, keys, lengths = _unpacked(texts, keys_of)
                held_out = np.repeat(table["held_out"].to_numpy(), lengths)
                for kind in GROUP_SHIFT:
                    numbers = _feature_numbers(keys, kind)
                    numbers |= held_out
                    numbers.sort()
                    first = np.flatnonzero(_starts(numbers >> np.uint64(1)))
                    n = np.add.reduceat(1 - (numbers & np.uint64(1)).view(np.int64), first)
                    numbers = numbers[first] & ~np.uint64(1)
                    parts = (numbers >> np.uint64(32) >> np.uint64(32 - part_bits)).view(np.int64)
                    edges = np.r_[np.flatnonzero(_starts(parts)), len(parts)]
                    rows = [(number.as_py(), kind, int(parts[a]), int(b - a), _squeezed(np.diff(numbers[a:b], prepend=np.uint64(0))),
                             _squeezed(n[a:b])) for a, b in zip(edges[:-1], edges[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)],
                                                     ["slice", "kind", "part", "size", "numbers", "n"])
    return ask


REPLY = "slice long, kind long, part long, size long, n binary, group_size long, total binary, distinct binary, key long, sum long, words long"


def _counted(key: tuple[pa.Scalar, ...], asked: pa.Table) -> pa.Table:
    """Replies to every slice: each feature's count in all training texts, and each
    group's total and number of distinct features.  Classes and histories also give
    rows of their own (key, sum, words), without a slice."""
    kind, part = (value.as_py() for value in key)
    sizes, shift = asked["size"].to_pylist(), np.uint64(GROUP_SHIFT[kind])
    numbers = np.concatenate([np.cumsum(_unsqueezed(x.as_buffer(), size), dtype=np.uint64) for x, size in zip(asked["numbers"], sizes)])
    counts = np.concatenate([_unsqueezed(x.as_buffer(), size) for x, size in zip(asked["n"], sizes)])
    numbers, place = np.unique(numbers, return_inverse=True)
    n = np.bincount(place, weights=counts).astype(np.int64)
    starts = _starts(numbers >> shift)
    group, first = np.cumsum(starts) - 1, np.flatnonzero(starts)
    total, distinct = np.add.reduceat(n, first), np.add.reduceat((n > 0).astype(np.int64), first)
    rows = []
    if kind != CELL:
        for number, size, end in zip(asked["slice"].to_pylist(), sizes, np.cumsum(sizes)):
            mine = place[end - size:end]
            groups = group[mine][_starts(group[mine])]
            rows.append((number, kind, part, size, _squeezed(n[mine]), len(groups), _squeezed(total[groups]), _squeezed(distinct[groups]),
                         None, None, None))
    if kind in (WORD, CELL):
        rows += [(None, kind, part, None, None, None, None, None, *sums) for sums in zip(
            (numbers[first] >> shift).tolist(), total.tolist(), distinct.tolist())]
    types = [pa.binary() if field.split()[1] == "binary" else pa.int64() for field in REPLY.split(", ")]
    return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                                [field.split()[0] for field in REPLY.split(", ")])


def _features(history: np.ndarray) -> tuple[np.ndarray, ...]:
    return (history // SKIP_BUCKETS, LAST_BUCKETS + history % SKIP_BUCKETS, LAST_BUCKETS + SKIP_BUCKETS + history)


def _class_log_shares(weights: np.ndarray, history: np.ndarray) -> np.ndarray:
    scores = sum(weights[f] for f in _features(history))
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _gradient(weights):
    """Observed minus expected class counts of each feature met in a task."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        observed, expected = np.zeros((2, FEATURES, CLASSES))
        for batch in batches:
            cell, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            history, row = np.unique(cell // CLASSES, return_inverse=True)
            counts = np.zeros((len(history), CLASSES))
            np.add.at(counts, (row, cell % CLASSES), n)
            share = np.exp(_class_log_shares(weights.value, history)) * counts.sum(axis=1, keepdims=True)
            for feature in _features(history):
                np.add.at(observed, feature, counts)
                np.add.at(expected, feature, share)
        met = np.flatnonzero(observed.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(met), *(pa.array(list(x[met]), pa.list_(pa.float64())) for x in (observed, expected))],
            ["feature", "observed", "expected"])
    return gather


def train(cells: DataFrame) -> np.ndarray:
    """Class weights of every hashed feature, from (key, n) of all histories.
    Each step moves a weight by its gradient over the expected count."""
    context, weights = cells.sparkSession.sparkContext, np.zeros((FEATURES, CLASSES))
    # A history's cells lie in one task, as its softmax needs them together.
    cells = stored(cells.select("key", "n").repartition(F.floor(F.col("key") / CLASSES)), "histories")
    for _ in range(GRADIENT_STEPS):
        shared = context.broadcast(weights)
        parts = cells.mapInArrow(_gradient(shared), "feature long, observed array<double>, expected array<double>")
        observed, expected = np.zeros((2, FEATURES, CLASSES))
        for feature, seen, thought in parts.toLocalIterator():
            observed[feature] += seen
            expected[feature] += thought
        weights = weights + np.clip((observed - expected) / (expected + 1), -1, 2) / 3
        shared.destroy()
    return weights


def _replies(replies: pa.Scalar, kind: int, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each token's count, and its group's total and number of distinct features."""
    mine = sorted((r for r in replies.values.to_pylist() if r["kind"] == kind), key=lambda r: r["part"])
    n, total, distinct = (np.concatenate([_unsqueezed(r[name], r[size]) for r in mine]).view(np.int64)
                          for name, size in (("n", "size"), ("total", "group_size"), ("distinct", "group_size")))
    numbers, place = np.unique(_feature_numbers(keys, kind), return_inverse=True)
    group = (np.cumsum(_starts(numbers >> np.uint64(GROUP_SHIFT[kind]))) - 1)[place]
    return n[place], total[group], distinct[group]


def _score(model):
    """The sums of every text of a slice, from the replies that the slice got."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of, (terms, class_sizes, all_size) = _Keys(), model.value
        for batch in batches:
            for texts, replies in zip(batch["texts"], batch["replies"]):
                table, keys, lengths = _unpacked(texts, keys_of)
                n = _replies(replies, WORD, keys)[0]
                share = (n + SMOOTHING) / class_sizes[_classes(keys)]
                for kind in (SKIP, LAST):
                    pairs, total, distinct = _replies(replies, kind, keys)
                    met = np.maximum(total, 1)
                    share = np.where(total > 0, np.maximum(pairs - DISCOUNT, 0) / met + DISCOUNT * distinct / met * share, share)
                cells = (_feature_numbers(keys, CELL) >> np.uint64(GROUP_SHIFT[CELL])).view(np.int64)
                first = np.cumsum(lengths) - lengths
                known, base, model_score = (np.add.reduceat(x, first) for x in (
                    (n > 0).astype(np.int64), np.log10((n + SMOOTHING) / all_size), np.log10(share) + terms[cells]))
                yield pa.RecordBatch.from_arrays(
                    [*(table[c].combine_chunks() for c in ("doc_id", "held_out")), *map(pa.array, (lengths, known, base, model_score))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return score


def text_scores(documents: DataFrame, held_out: Column) -> DataFrame:
    """log10 probabilities of every document's words and end.

    Learns from the rows where ``held_out`` is not true.  ``base_score`` is that
    of smoothed single-word shares, ``score`` the model's; words not met in
    training share one smoothed count (a class's own, for the model).  Null texts
    count as empty: their only token is the end.  Each input row gives one row.
    """
    rows = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    slices = stored(rows.mapInArrow(_slices, "size long, texts binary").withColumn("slice", F.monotonically_increasing_id()),
                    "texts", **FEW_AT_A_TIME)
    size = slices.agg(F.sum("size")).first()[0] or 0
    asked = slices.select("slice", "texts").mapInArrow(
        _requests((size // COUNTED_BYTES).bit_length()), "slice long, kind long, part long, size long, numbers binary, n binary")
    replies = stored(asked.groupBy("kind", "part").applyInArrow(_counted, REPLY), "counts")
    sums = replies.where("slice is null")
    weights = train(sums.where((F.col("kind") == CELL) & (F.col("sum") > 0)).select("key", F.col("sum").alias("n")))

    totals = np.zeros((CLASSES, 2))
    for kind, n, distinct in sums.where(F.col("kind") == WORD).groupBy("key").agg(F.sum("sum"), F.sum("words")).collect():
        totals[kind] = n, distinct
    train_tokens, vocabulary = (int(x) for x in totals.sum(axis=0))
    terms = _class_log_shares(weights, np.arange(HISTORIES)) / np.log(10)
    model = documents.sparkSession.sparkContext.broadcast(
        (terms.ravel(), totals[:, 0] + SMOOTHING * (totals[:, 1] + 1), train_tokens + SMOOTHING * (vocabulary + 1)))

    answers = replies.where("slice is not null").groupBy("slice").agg(
        F.collect_list(F.struct("kind", "part", "size", "n", "group_size", "total", "distinct")).alias("replies"))
    return slices.select("slice", "texts").join(answers, "slice").select("texts", "replies").mapInArrow(
        _score(model), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def documents_scores(spark, folder: str) -> DataFrame:
    """Score a corpus folder's documents; a tenth of them, by the CRC-32 of their
    id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return text_scores(read_documents(spark, folder), held_out)
