"""Isolation-forest anomaly flags (Liu, Ting and Zhou, 2008).

Spark ML has no isolation forest, so it is built from Spark steps:

1. **Sampling.** Every row is offered to each of ``n_trees`` trees with a
   hash-derived priority; per tree the ``sample_size`` rows of lowest
   priority form its sub-sample. The row-number filter runs as a group limit
   before the shuffle, so at most ``sample_size`` rows per tree and task move.
2. **Growing.** ``applyInPandas`` grows one tree per group (a group holds at
   most ``sample_size`` rows), emitting the tree as flat node rows.
3. **Scoring.** The trees — at most ``n_trees × (2·sample_size − 1)`` nodes,
   a bound fixed by the parameters, not the data — are shipped to the
   executors, and ``mapInPandas`` scores every row with vectorised NumPy
   tree walks.
4. **Flagging.** Rows whose anomaly score exceeds the ``1 − contamination``
   quantile of all scores are flagged.

The sample, the trees and so the flags depend only on the row keys and the
seed, not on partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StructField, StructType)

from parcelsight.operators.common import attach_scalars

EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = StructType([
    StructField("tree", IntegerType()), StructField("node", IntegerType()),
    StructField("feature", IntegerType()), StructField("threshold", DoubleType()),
    StructField("left", IntegerType()), StructField("right", IntegerType()),
    StructField("size", LongType()), StructField("depth", IntegerType()),
])


def average_path_length(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary search tree of n items."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _grow_tree(x: np.ndarray, tree: int, seed: int, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on sample ``x``; returns node rows."""
    rng = np.random.default_rng([seed, tree])
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, None)]
    while stack:
        idx, depth, parent, side = stack.pop()
        node_id = len(nodes)
        nodes.append([tree, node_id, -1, 0.0, -1, -1, int(len(idx)), depth])
        if parent >= 0:
            nodes[parent][4 if side == "L" else 5] = node_id
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            continue
        f = int(rng.choice(candidates))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        nodes[node_id][2], nodes[node_id][3] = f, t
        stack.append((idx[~go_left], depth + 1, node_id, "R"))
        stack.append((idx[go_left], depth + 1, node_id, "L"))
    return [tuple(n) for n in nodes]


def _tree_grower(features: list[str], seed: int, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["_tree"].iloc[0])
        x = pdf[features].to_numpy(dtype="float64")
        rows = _grow_tree(x, tree, seed, max_depth)
        return pd.DataFrame(rows, columns=NODE_SCHEMA.fieldNames())
    return grow


def _scorer(trees: dict, features: list[str], sample_size: int, out_cols: list[str]):
    # Normalise by the sample size the trees were actually grown on (fewer
    # rows than ``sample_size`` give smaller samples).
    grown = max((int(t["root_size"]) for t in trees.values()), default=sample_size)
    c_n = average_path_length(min(sample_size, grown))

    def walk(x: np.ndarray, t: dict) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        active = t["feature"][node] >= 0
        while active.any():
            f = t["feature"][node[active]]
            go_left = x[active, f] < t["threshold"][node[active]]
            node[active] = np.where(go_left, t["left"][node[active]], t["right"][node[active]])
            active = t["feature"][node] >= 0
        return t["depth"][node] + t["leaf_adjust"][node]

    def score(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            total = np.zeros(len(x))
            for t in trees.values():
                total += walk(x, t)
            mean_path = total / max(len(trees), 1)
            pdf = pdf.copy()
            pdf["anomaly_score"] = np.power(2.0, -mean_path / c_n) if c_n > 0 else 0.5
            yield pdf[out_cols]
    return score


def isolation_forest(df: DataFrame, keys: list[str], features: list[str],
                     n_trees: int = 100, sample_size: int = 256, contamination: float = 0.1,
                     seed: int = 42) -> DataFrame:
    """Score every row of ``df`` and flag the most isolated ``contamination`` share.

    Returns ``keys``, ``features``, ``anomaly_score`` (0..1, higher is more
    anomalous) and ``is_anomaly``.
    """
    spark = df.sparkSession
    base = df.select(*keys, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f)
                              for f in features])
    max_depth = max(1, math.ceil(math.log2(max(sample_size, 2))))
    key_hash = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    # A tree takes the rows with its smallest hashes.  A row is offered only to trees
    # where its hash is below what four times the sample would reach, so that rows are
    # not copied for every tree; that fewer than a sample get through can't happen in
    # practice (odds below 1e-100).
    share = min(1.0, 4 * sample_size / max(base.count(), 1))
    highest = min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))
    priority = lambda tree: F.xxhash64(key_hash, tree)
    offers = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda tree: priority(tree) <= highest)
    offered = base.withColumn("_tree", F.explode(offers)).withColumn("_prio", priority(F.col("_tree")))
    w = Window.partitionBy("_tree").orderBy("_prio", *keys)
    sample = (offered.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= sample_size).drop("_rn", "_prio"))
    nodes = (sample.groupBy("_tree")
             .applyInPandas(_tree_grower(features, seed, max_depth), NODE_SCHEMA))
    # Bounded by n_trees * (2 * sample_size - 1) node rows, whatever the input size.
    node_rows = nodes.toPandas()
    trees = {}
    for tree, g in node_rows.groupby("tree"):
        g = g.sort_values("node")
        size = g["size"].to_numpy()
        trees[int(tree)] = {
            "feature": g["feature"].to_numpy(dtype=np.int64),
            "threshold": g["threshold"].to_numpy(dtype="float64"),
            "left": g["left"].to_numpy(dtype=np.int64),
            "right": g["right"].to_numpy(dtype=np.int64),
            "depth": g["depth"].to_numpy(dtype="float64"),
            "leaf_adjust": np.array([average_path_length(s) for s in size]),
            "root_size": int(size[0]) if len(size) else 0,
        }
    shipped = spark.sparkContext.broadcast(trees)
    out_cols = [*keys, *features, "anomaly_score"]
    out_schema = StructType([*[base.schema[c] for c in keys + features],
                             StructField("anomaly_score", DoubleType())])

    def score(batches):
        yield from _scorer(shipped.value, features, sample_size, out_cols)(batches)

    scored = base.mapInPandas(score, out_schema)
    # A quantile summary keeps the cut's memory fixed however many rows are scored.
    cut = scored.agg(F.percentile_approx("anomaly_score", 1.0 - contamination, 10_000)
                     .alias("_cut"))
    return (attach_scalars(scored, cut)
            .withColumn("is_anomaly", F.col("anomaly_score") > F.col("_cut"))
            .drop("_cut"))
