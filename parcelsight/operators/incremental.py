"""Incremental loads into keyed Parquet tables.

Two ways to fold a batch into a target table:

* :func:`insert_new` — insert rows whose key is not in the target yet and
  leave known keys as they are (a left-anti join against the target's key
  column, then an append). Applying the same batch again inserts nothing.
* :func:`upsert_latest` — keep, per key, the row that is greatest by an
  ordering (for example ``loaded_at`` then ``delivery_id``). The target is
  partitioned into buckets; those that a batch touches get a new version. Because "greatest" does not depend on arrival order, applying
  loads one by one, again, or all at once gives the same table.

:func:`load_in_batches` slices a source by a batch column, applies the
batches in order and records each finished batch in a commit log, so a rerun
after a stop resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from parcelsight.session import holds_no_table
from parcelsight.sources.store import new_stamp

BUCKETS = 64
BUCKET_COL = "_bucket"
VERSION_COL = "_version"
VERSION_SCHEMA = f"{BUCKET_COL} int, {VERSION_COL} string"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if holds_no_table(error):
            return False
        raise


def _bucket(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def insert_new(spark: SparkSession, target: str, batch: DataFrame, key: str,
               buckets: int = BUCKETS) -> None:
    """Append the rows of ``batch`` whose ``key`` the target does not hold yet."""
    fresh = batch.dropDuplicates([key]).withColumn(BUCKET_COL, _bucket([key], buckets))
    if _exists(spark, target):
        known = spark.read.parquet(target).select(key)
        fresh = fresh.join(known, key, "left_anti")
    (fresh.select(*batch.columns, BUCKET_COL).write.mode("append")
     .partitionBy(BUCKET_COL).parquet(target))


def _versions_path(target: str) -> str:
    return f"{target.rstrip('/')}-versions"


def _current(spark: SparkSession, target: str) -> DataFrame:
    """The rows of each bucket's newest complete version."""
    newest = (spark.read.schema(VERSION_SCHEMA).parquet(_versions_path(target))
              .groupBy(BUCKET_COL).agg(F.max(VERSION_COL).alias(VERSION_COL)))
    # One row for each bucket, so that only the newest versions' files are read.
    return spark.read.parquet(target).join(F.broadcast(newest), [BUCKET_COL, VERSION_COL])


def upsert_latest(spark: SparkSession, target: str, batch: DataFrame, keys: list[str],
                  order: list[str], bucket: Column | None = None) -> None:
    """Keep per key the row greatest by ``order``.

    ``bucket`` is a whole number that the key determines, such as its month; by
    default a hash of the key.  Buckets with rows in the batch get a new version,
    others keep their files.  Readers see new versions once all are written, so a
    load that stops on the way changes nothing.
    """
    cols = batch.columns
    incoming = batch.withColumn(BUCKET_COL, _bucket(keys, BUCKETS) if bucket is None else bucket.cast("int"))
    if _exists(spark, _versions_path(target)):
        touched = incoming.select(BUCKET_COL).distinct()
        current = (_current(spark, target).join(F.broadcast(touched), BUCKET_COL, "left_semi")
                   .select(*cols, BUCKET_COL))
        incoming = current.unionByName(incoming)
    best = (incoming.groupBy(*keys, BUCKET_COL)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]),
                          F.struct(*[F.col(c) for c in order])).alias("_row"))
            .select(*keys, "_row.*", BUCKET_COL))
    version = new_stamp()
    (best.select(*cols, BUCKET_COL, F.lit(version).alias(VERSION_COL)).write.mode("append")
     .partitionBy(BUCKET_COL, VERSION_COL).parquet(target))
    written = spark.read.parquet(target).where(F.col(VERSION_COL) == version)
    (written.select(F.col(BUCKET_COL).cast("int"), VERSION_COL).distinct().coalesce(1)
     .write.mode("append").parquet(_versions_path(target)))


COMMIT_SCHEMA = StructType([StructField("batch", StringType()), StructField("rows", LongType())])


def committed_batches(spark: SparkSession, log_path: str) -> set[tuple[str, int]]:
    """The applied batches, each with the rows it had then."""
    if not _exists(spark, log_path):
        return set()
    return {(r["batch"], r["rows"]) for r in spark.read.schema(COMMIT_SCHEMA).parquet(log_path).collect()}


def load_in_batches(spark: SparkSession, source: DataFrame, batch_col: str, target: str,
                    apply: Callable[[SparkSession, str, DataFrame], None],
                    log_path: str) -> list[str]:
    """Apply ``source`` to ``target`` one batch value at a time, in order.

    ``batch_col`` is a column expression name of ``source`` whose distinct
    values (a handful: e.g. the load month) define the batches. A batch is
    skipped only if the commit log has it with as many rows as it has now: one
    that rows have joined since is applied again, which ``apply`` must tolerate.
    Returns the batches applied in this call.
    """
    counts = source.groupBy(batch_col).count().collect()
    done = committed_batches(spark, log_path)
    applied = []
    for value, rows in sorted(counts, key=lambda r: (r[0] is not None, r[0])):
        label = str(value)
        if (label, rows) in done:
            continue
        apply(spark, target, source.where(F.col(batch_col).eqNullSafe(F.lit(value))).drop(batch_col))
        (spark.createDataFrame([(label, rows)], COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(log_path))
        applied.append(label)
    return applied


def read_target(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """The present rows of a table that either kind of load keeps."""
    versioned = _exists(spark, _versions_path(target))
    return (_current(spark, target) if versioned else spark.read.parquet(target)).select(*columns)


# ---------------------------------------------------------------------------
# Reference statements for the tests (DuckDB over the warehouse tables).

# Courier deliveries merged by id: rows sharing an id are identical copies.
COURIER_MERGE_SQL = "SELECT DISTINCT * FROM courier_delivery_fact"

# Current periodic facts: per natural key the latest load, then the larger id.
PERIODIC_UPSERT_SQL = """
SELECT department_id, parcel_type_id, transport_body_type_id, start_period_id, delivery_id,
       end_period_id, deliveries_count, average_dwell_parcel_type, deliveries_share_percentage,
       loaded_at
FROM delivery_periodic_fact
QUALIFY row_number() OVER (PARTITION BY department_id, parcel_type_id, transport_body_type_id,
                                        start_period_id
                           ORDER BY loaded_at DESC, delivery_id DESC) = 1
"""
