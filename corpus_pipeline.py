"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, corpus folder) and works on all that the one
before kept.  All but the last return the columns they were given.  Documents need
the columns doc_id, text, lang and source; others are carried along.  An empty table
gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelsight.llm import byte_bpe, packing, quality, simhash, substrings
from parcelsight.llm.common import read_documents, stored


def reject_poor_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, accepts."""
    weights = quality.train(documents, quality.trusted_labels(spark, folder))
    return documents.where(quality.quality_score(F.col("text"), weights) >= quality.KEEP_SCORE)


def reject_rule_breakers(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents within the fixed limits and the fences of their language and source.
    Null and empty texts have too few words and go."""
    return quality.with_rules(documents).where("rules.kept").select("document.*")


def reject_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that of the smallest doc_id (null
    last).  Of rows equal in doc_id and text one stays."""
    return simhash.keep_one_of_each(documents)


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents without passages that an earlier one has (smaller doc_id, null
    first).  Null texts stay null; a text may become empty, but its row stays."""
    text = F.col("removal.kept_text")
    changed = F.col("document").withField("text", text)
    if "n_chars" in documents.columns:
        changed = changed.withField("n_chars", F.char_length(text).cast(documents.schema["n_chars"].dataType))
    return substrings.without_repeats(documents).select(changed.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences.  A null
    or empty text is a single end token."""
    return packing.packed_documents(documents, byte_bpe.tokenizer_file())


STAGES = [
    ("quality classifier", reject_poor_quality),
    ("quality rules", reject_rule_breakers),
    ("near duplicates", reject_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each one's result."""
    documents = read_documents(spark, folder)
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
