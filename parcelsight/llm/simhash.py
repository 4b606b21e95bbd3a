"""Near-duplicate groups by SimHash and a Gray-ordered hierarchical index.

Fingerprints are cut into eight bytes.  Two that differ in at most two bits
agree on six of the bytes, so each fingerprint is filed under every pattern of
six bytes: the index's upper nodes, spread over the cluster.  Below a node the
fingerprints are sorted by Gray rank, which puts those that share their first
free byte side by side: the next level.  Groups whose free bytes already differ
by more than the allowed bits are skipped as a whole.  A node has at most 65,536
distinct fingerprints, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelsight.llm.common import read_documents, stored, text_slices

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# The pairs of byte positions (0 lowest) left free by an upper node.
FREE_BYTES = list(combinations(range(7, -1, -1), 2))

# For each distance, the bytes within it of each byte.
_NEAR = [[[b for b in range(256) if (a ^ b).bit_count() <= d] for a in range(256)] for d in range(MAX_DISTANCE + 1)]


def fingerprint(text: str) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = ([b" ".join(words)] if len(words) < SHINGLE_WORDS
                else map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(t) for part in text_slices(texts) for t in part], pa.int64())


def _gray_rank(value: Column) -> Column:
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _root(parent: dict[int, int], item: int) -> int:
    while parent[item] != item:
        parent[item] = item = parent[parent[item]]
    return item


def _node_links(free: int, members: list[int]) -> Iterator[tuple[int, int]]:
    """Star links that connect what is near under one upper node, given its
    members in Gray order."""
    high, low = (8 * position for position in FREE_BYTES[free])
    if len(members) == 2:
        if ((members[0] ^ members[1]) & (1 << 64) - 1).bit_count() <= MAX_DISTANCE:
            yield max(members), min(members)
        return
    groups = {byte: {m >> low & 255: m for m in run} for byte, run in groupby(members, lambda m: m >> high & 255)}
    parent = {m: m for m in members}
    for byte, leaves in groups.items():
        for other in _NEAR[MAX_DISTANCE][byte]:
            if other < byte or other not in groups:
                continue
            near, others = _NEAR[MAX_DISTANCE - (byte ^ other).bit_count()], groups[other]
            for leaf, member in leaves.items():
                for b in near[leaf]:
                    if b in others:
                        one, two = _root(parent, member), _root(parent, others[b])
                        parent[max(one, two)] = min(one, two)
    for member in members:
        if (root := _root(parent, member)) != member:
            yield member, root


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links under the upper nodes of a partition that is sorted by node."""
    node, members, found = None, [], []

    def flush():
        rows = [pa.array(side, pa.int64()) for side in ([a for a, _ in found], [b for _, b in found])]
        found.clear()
        return pa.RecordBatch.from_arrays(rows, ["a", "b"])

    for batch in batches:
        frees, patterns, prints = (batch.column(i).to_pylist() for i in range(3))
        for free, pattern, value in zip(frees, patterns, prints):
            if (free, pattern) != node:
                if len(members) > 1:
                    found.extend(_node_links(node[0], members))
                node, members = (free, pattern), []
            members.append(value)
        if len(found) > 50_000:
            yield flush()
    if len(members) > 1:
        found.extend(_node_links(node[0], members))
    yield flush()


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a > b) that connect all distinct ``fingerprint`` values within the
    maximum distance, directly or over others."""
    masks = [~((255 << 8 * i) | (255 << 8 * j)) & (1 << 64) - 1 for i, j in FREE_BYTES]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("fingerprint")
    nodes = F.explode(F.array(*[F.struct(F.lit(i).alias("free"), value.bitwiseAND(F.lit(m)).alias("pattern"))
                                for i, m in enumerate(signed)]))
    return (prints.select(value, nodes.alias("node"))
            .select("node.free", "node.pattern", "fingerprint")
            .repartition("free", "pattern")
            .sortWithinPartitions("free", "pattern", _gray_rank(value))
            .mapInArrow(_links, "a long, b long").distinct())


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, root being the smallest node it is
    connected to.  Alternates linking each node's larger and smaller neighbours
    to its smallest one until nothing changes."""
    links, before = stored(links.where("a <> b"), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")


def _grouped(documents: DataFrame) -> DataFrame:
    """(doc_id, digest of the text, fingerprint, root, component_id) for every
    row; root is one fingerprint of the group."""
    prints = F.arrow_udf(_fingerprints, "long")
    rows = stored(documents.select("doc_id", F.xxhash64("text").alias("digest"), prints("text").alias("fingerprint")), "simhash")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected(near_links(distinct)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(grouped.join(first, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row: 16 hex digits and the
    smallest doc_id among all documents reachable over near fingerprints.

    Null and blank texts have fingerprint zero and are linked like any other.
    Rows without doc_id stay; they never name a group.
    """
    return _grouped(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: that of
    the smallest doc_id (null last), and of the smallest digest if texts share it.
    Rows equal in doc_id and text are one document."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    kept = _grouped(documents).groupBy("root").agg(F.min(order).alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.digest").alias("kept_digest"))
    rows = documents.select("doc_id", F.xxhash64("text").alias("digest"), F.struct("*").alias("document"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("document.*")


def documents_near_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of a corpus folder's documents."""
    return near_duplicates(read_documents(spark, folder))
