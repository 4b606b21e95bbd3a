"""Shards by a weighted hash tree of regions, racks and shards.

At each level a document goes to the child with the smallest hash draw divided
by the child's weight, so a child gets its weight's share, and a changed weight
moves documents only in or out of the subtrees it concerns.  A shard added to a
full cluster opens a region of its own: it takes documents only into itself.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelsight.llm.common import read_documents, stored

# Region -> rack -> {shard: weight}.
Tree = list[list[dict[int, float]]]

# Two regions of two racks of two shards.
FULL_CLUSTER: Tree = [[{0: 1.0, 1: 1.0}, {2: 1.0, 3: 1.0}], [{4: 1.0, 5: 1.0}, {6: 1.0, 7: 1.0}]]

# A shard's rows are numbered in so many parts, so that no task gets a whole shard.
SLOT_PARTS = 4096


def with_shard_added(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with the next shard number in a new region."""
    return [*tree, [{1 + max(s for region in tree for rack in region for s in rack): weight}]]


def _lightest(key: Column, level: str, children: list[tuple[Column, float, int]]) -> Column:
    """The value of the child with the smallest weighted draw.  ``children`` has
    (value, weight, lasting number) of each."""
    draws = []
    for value, weight, number in children:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}/{number}")), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(number).alias("tie"), value.alias("value")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["value"]


def shard_of(key: Column, tree: Tree = FULL_CLUSTER) -> Column:
    """The shard of a key (null is a key like others)."""
    regions = []
    for r, region in enumerate(tree):
        racks = []
        for k, rack in enumerate(region):
            shards = [(F.lit(shard), weight, shard) for shard, weight in rack.items() if weight > 0]
            if shards:
                racks.append((_lightest(key, f"shard/{r}/{k}", shards), sum(w for _, w, _ in shards), k))
        if racks:
            regions.append((_lightest(key, f"rack/{r}", racks), sum(w for _, w, _ in racks), r))
    return _lightest(key, "region", regions)


def with_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``slot``, numbered from 0 without gaps within each shard.

    Parts of a shard are counted first; a row's slot is its place in its part
    plus the size of the parts before it."""
    part = F.pmod(F.xxhash64(*order), F.lit(SLOT_PARTS)).cast("int")
    rows = rows.withColumn("_part", part)
    sizes = rows.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    before = sizes.selectExpr("shard", "_part", "sum(_n) OVER (PARTITION BY shard ORDER BY _part) - _n AS _before")
    columns = ", ".join(order)
    numbered = rows.selectExpr("*", f"row_number() OVER (PARTITION BY shard, _part ORDER BY {columns}) - 1 AS _place")
    # At most SLOT_PARTS rows for each shard.
    return numbered.join(F.broadcast(before), ["shard", "_part"]).withColumn(
        "slot", (F.col("_place") + F.col("_before")).cast("long")).drop("_part", "_place", "_before")


def sharded(documents: DataFrame, tree: Tree = FULL_CLUSTER) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row.

    ``size`` is the text's UTF-8 bytes plus one, ``grown_shard`` the shard once
    one more is added.  Null texts have no bytes; rows with one doc_id share a
    shard and take separate slots.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_shard_added(tree)).alias("grown_shard")), "shards")
    return with_slots(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def documents_sharded(spark, folder: str) -> DataFrame:
    """Place every document of a corpus folder in eight shards."""
    return sharded(read_documents(spark, folder))
