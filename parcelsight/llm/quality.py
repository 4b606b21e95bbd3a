"""Quality of documents: adaptive rules and a positive-unlabelled classifier.

Both work on the same measures of a whole text.  The rules set a fence for each
measure from quantile sketches per language and source, merged with those of the
language and of all texts.  The classifier learns
from trusted good texts and unlabelled ones, by the non-negative unbiased risk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelsight.llm.common import read_documents, stored, word_hashes
from parcelsight.llm.substrings import HASH_FACTORS, run_hashes

REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Shares of a text, each high in some kind of junk.
MEASURES = ("symbol_share", "exclaim_share", "capital_share", "repeat_share", "line_share")

# A text fails a rule beyond the group's median plus FENCE_SPREADS times its
# spread: the distance from the LOWER quantile, as junk lies above the median,
# and the text's own sampling error.  Both count on the arcsine scale, where a
# share's error depends on the size of the text only.
LOWER = 0.1
FENCE_SPREADS = 3.5

# A wider group counts as so many rows of a narrower one.
WIDER_ROWS = 20

# Bounds of the classifier's training sample; every text is scored.
POSITIVE_SAMPLE = 20_000
UNLABELLED_SAMPLE = 40_000
KEEP_SCORE = 0.7

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURED = pa.struct([*((name, pa.int64()) for name in _BASE), *((name, pa.float64()) for name in MEASURES)])
MEASURED = ", ".join([*(f"{name} long" for name in _BASE), *(f"{name} double" for name in MEASURES)])


def measure(text: str | None) -> dict[str, float]:
    """Counts and shares of one text (null: empty)."""
    raw = (text or "").encode()
    words = word_hashes(raw)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n_words, starts = len(words), int(counts[:128].sum() + counts[192:].sum())
    word_chars = starts - int(counts[9:14].sum() + counts[32])
    lines, seen, repeated = raw.split(b"\n"), set(), 0
    for line in lines:
        if line in seen:
            repeated += 1
        elif line and not line.isspace():
            seen.add(line)
    n_repeat = 0
    if n_words > REPEAT_WORDS:
        _, place, times = np.unique(run_hashes(words, REPEAT_WORDS, HASH_FACTORS[0]), return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[place] > 1)
        edges = np.zeros(n_words + 1, np.int64)
        edges[again] += 1
        edges[again + REPEAT_WORDS] -= 1
        n_repeat = int((np.cumsum(edges) > 0).sum())
    symbols, chars, many = int(counts[_SYMBOLS].sum()), max(word_chars, 1), max(n_words, 1)
    capitals, small = int(counts[65:91].sum()), int(counts[97:123].sum())
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": repeated, "n_repeat_words": n_repeat,
            "symbol_share": symbols / chars, "exclaim_share": int(counts[33]) / chars,
            "capital_share": capitals / max(capitals + small, 1), "repeat_share": 1 - len(np.unique(words)) / many if n_words >= MIN_WORDS else 0.0,
            "line_share": repeated / max(len(lines), 1)}


def _measures(texts: pa.Array) -> pa.Array:
    return pa.array([measure(t.as_py()) for t in texts], _MEASURED)


def measures(text: Column) -> Column:
    return F.arrow_udf(_measures, MEASURED)(text)


def _base_failed(m: str) -> Column:
    return F.expr(f"{m}.n_words < {MIN_WORDS} OR 100 * {m}.n_repeat_words > {MAX_REPEAT_PERCENT} * {m}.n_words")


def _fences(measured: DataFrame) -> DataFrame:
    """(_fenced, _fence): each group's median and spread of every measure, on the
    arcsine scale, for (lang, source, m)."""
    quantiles = [F.percentile_approx(f"m.{name}", F.array(F.lit(LOWER), F.lit(0.5)), 1000).alias(name) for name in MEASURES]
    sketches = stored(measured.rollup("lang", "source").agg(F.grouping_id().alias("level"), F.count("*").alias("n"), *quantiles).select(
        "level", "lang", "source", "n", F.struct(*[F.transform(name, lambda x: F.asin(F.sqrt(x))).alias(name) for name in MEASURES]).alias("q")), "sketches")
    group, language, everything = (sketches.where(f"level = {level}").alias(name) for level, name in ((0, "g"), (1, "l"), (3, "e")))

    def merged(name: str, place: int) -> Column:
        value = F.col(f"e.q.{name}")[place]
        for narrower in ("l", "g"):
            n = F.col(f"{narrower}.n")
            value = (n * F.col(f"{narrower}.q.{name}")[place] + WIDER_ROWS * value) / (n + WIDER_ROWS)
        return value

    return group.join(language, F.col("g.lang").eqNullSafe(F.col("l.lang"))).crossJoin(F.broadcast(everything)).select(
        F.struct("g.lang", "g.source").alias("_fenced"),
        F.struct(*[F.struct(merged(name, 1).alias("middle"), (merged(name, 1) - merged(name, 0)).alias("spread")).alias(name)
                   for name in MEASURES]).alias("_fence"))


def _beyond(name: str) -> Column:
    """Whether a text's measure lies beyond its fence.  Shares are of words, and
    ``line_share`` is of lines."""
    share, fence = F.col(f"m.{name}"), F.col(f"_fence.{name}")
    size = F.col("m.n_dup_lines") / share if name == "line_share" else F.greatest("m.n_words", F.lit(1))
    return F.when(share > 0, F.asin(F.sqrt(share)) > fence["middle"] + FENCE_SPREADS * F.hypot(fence["spread"], 0.5 / F.sqrt(size))).otherwise(False)


def with_rules(documents: DataFrame) -> DataFrame:
    """(document, rules) for every row: all its columns, and the measures,
    base_failed and kept.

    Fixed limits reject very short and self-repeating texts; the fences of the
    text's own language and source, taken from all documents, reject outliers.
    Small groups lean on their language and on all texts.  A group that is junk for
    the most part counts as normal.  Null languages and sources form groups of
    their own; null texts are empty.
    """
    fences = stored(_fences(documents.select("lang", "source", measures(F.col("text")).alias("m"))), "fences")
    outlier = F.lit(False)
    for name in MEASURES:
        outlier = outlier | _beyond(name)
    rows = documents.select(F.struct("*").alias("document"), measures(F.col("text")).alias("m"))
    same = F.col("document.lang").eqNullSafe(F.col("_fenced.lang")) & F.col("document.source").eqNullSafe(F.col("_fenced.source"))
    return rows.join(fences, same, "left").select("document", F.struct(
        "m.*", _base_failed("m").alias("base_failed"), (~_base_failed("m") & ~outlier).alias("kept")).alias("rules"))


def documents_rules(spark, folder: str) -> DataFrame:
    """Rule measures and verdicts for every document of a corpus folder."""
    documents = read_documents(spark, folder).select("doc_id", "text", "lang", "source")
    return with_rules(documents).select("document.doc_id", *(f"rules.{c}" for c in (*_BASE, "base_failed", "kept")))


def _inputs(rows: list[dict]) -> np.ndarray:
    """Bounded classifier inputs: each measure, soft steps of it and length."""
    shares = np.array([[r[name] for name in MEASURES] for r in rows], float).reshape(len(rows), len(MEASURES))
    words = np.array([r["n_words"] for r in rows], float)[:, None]
    repeats = np.array([r["n_repeat_words"] for r in rows], float)[:, None] / np.maximum(words, 1)
    return np.hstack([shares, np.tanh(shares * 20), np.maximum(shares - 0.4, 0), repeats, repeats > 0.3,
                      np.log1p(words) / 8, words < MIN_WORDS, np.ones((len(rows), 1))])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05) -> np.ndarray:
    """Weights of a logistic scorer that minimise the non-negative unbiased risk
    prior * R(positive as good) + max(0, R(unlabelled as bad) - prior * R(positive as bad))."""
    weights, mean, square = np.zeros((3, positive.shape[1]))
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (positive, unlabelled))
        bad = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        negative = unlabelled.T @ u / len(u) - prior * positive.T @ p / len(p)
        gradient = prior * positive.T @ (p - 1) / len(p) + negative if bad >= 0 else -negative
        gradient = gradient + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights = weights - rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def train(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the classifier: ``labels`` (doc_id, quality) names trusted documents.

    The share of good ones among the labelled estimates the class prior.  Samples
    are taken in hash order, up to POSITIVE_SAMPLE and UNLABELLED_SAMPLE texts.
    Without any good label, every text scores one half.
    """
    prior = labels.agg(F.avg("quality")).first()[0]
    order = F.xxhash64("doc_id")
    good = labels.where("quality = 1").select("doc_id").distinct()
    sets = []
    for ids, size in ((documents.select("doc_id").join(good, "doc_id", "left_semi"), POSITIVE_SAMPLE),
                      (documents.select("doc_id"), UNLABELLED_SAMPLE)):
        chosen = F.broadcast(ids.orderBy(order, "doc_id").limit(size).distinct())
        found = documents.join(chosen, "doc_id", "left_semi").select(measures(F.col("text")).alias("m")).limit(size)
        sets.append(_inputs([r["m"].asDict() for r in found.collect()]))
    if not prior or not len(sets[0]) or not len(sets[1]):
        return np.zeros(_inputs([]).shape[1])
    return fit(*sets, min(prior, 0.98))


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The probability that a text is good; null texts count as empty."""
    def score(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py()) for t in texts]
        return pa.array(1 / (1 + np.exp(-np.clip(_inputs(rows) @ weights, -30, 30))), pa.float64())
    return F.arrow_udf(score, "double")(text)


def trusted_labels(spark, folder: str) -> DataFrame:
    """The labels to learn from; a quarter of them, by the CRC-32 of the doc_id,
    is held out for tests."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("crc32(CAST(doc_id AS STRING)) % 4 <> 2").select("doc_id", "quality")


def documents_quality(spark, folder: str) -> DataFrame:
    """Quality scores of every document of a corpus folder."""
    documents = read_documents(spark, folder)
    weights = train(documents, trusted_labels(spark, folder))
    scored = documents.select("doc_id", F.expr("crc32(CAST(doc_id AS STRING)) % 4 = 2").alias("held_out"),
                              quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
