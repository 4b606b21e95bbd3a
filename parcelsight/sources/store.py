"""Stamped snapshots, result tables and models in the shared folder.

Layout under ``{shared}/parcelsight-store/{warehouse tag}/``::

    snapshots/{extract}/run_ts={stamp}/      one folder per stored extract
    results/{result}/run_ts={stamp}/         one folder per stored result table
    commits/kind=…/name=…/                   one row per completed write
    models/{name}/                           saved Spark ML pipelines

A write becomes visible only when its commit row is appended, after the
data files are complete; readers pick the newest committed stamp from the
small commit table and then read that one folder, never the older ones. An
interrupted run therefore leaves no half-written table behind a commit, and
a rerun starts from the newest complete write.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from parcelsight.session import holds_no_table, shared_dir

ENTRY_SCHEMA = StructType([
    StructField("analysis_type", StringType()), StructField("run_ts", StringType()),
    StructField("rows", LongType()), StructField("columns", LongType()),
])
COMMIT_SCHEMA = StructType([*ENTRY_SCHEMA.fields, StructField("kind", StringType()),
                            StructField("name", StringType())])


class EmptyExtractError(RuntimeError):
    """An extract with no rows is never published."""


_stamp_lock = threading.Lock()
_last_stamp = [""]


def new_stamp() -> str:
    """A run stamp (UTC, microseconds) strictly later than any stamp issued before."""
    with _stamp_lock:
        now = dt.datetime.now(dt.timezone.utc)
        stamp = now.strftime("%Y%m%dT%H%M%S%fZ")
        while stamp <= _last_stamp[0]:
            now += dt.timedelta(microseconds=1)
            stamp = now.strftime("%Y%m%dT%H%M%S%fZ")
        _last_stamp[0] = stamp
        return stamp


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once for several
    results, and safe from lost executors."""
    path = f"{shared_dir(df.sparkSession)}/parcelsight-copies/{name}-{new_stamp()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Store:
    """Stamped tables of one warehouse in the shared folder."""

    def __init__(self, spark: SparkSession, warehouse_root: str, base: str | None = None):
        self.spark = spark
        tag = hashlib.sha1(warehouse_root.rstrip("/").encode()).hexdigest()[:12]
        self.root = f"{(base or shared_dir(spark)).rstrip('/')}/parcelsight-store/{tag}"

    # --- commit log -----------------------------------------------------------

    def _commits_path(self) -> str:
        return f"{self.root}/commits"

    def commit(self, kind: str, name: str, analysis_type: str | None, stamp: str,
               rows: int, columns: int) -> None:
        """Record a completed write; the log is partitioned by kind and name so
        that finding the newest stamp of one table lists only its own entries."""
        row = [(analysis_type, stamp, rows, columns)]
        (self.spark.createDataFrame(row, ENTRY_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self._commits_path()}/kind={kind}/name={name}"))

    def commits(self) -> DataFrame:
        """The whole commit log (kind and name come from the partition folders)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits_path())
        except AnalysisException as error:
            if not holds_no_table(error):
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def newest_stamp(self, kind: str, name: str) -> str | None:
        try:
            entries = self.spark.read.schema(ENTRY_SCHEMA).parquet(
                f"{self._commits_path()}/kind={kind}/name={name}")
        except AnalysisException as error:
            if not holds_no_table(error):
                raise
            return None
        return entries.agg(F.max("run_ts").alias("ts")).first()["ts"]

    # --- snapshots --------------------------------------------------------------

    def snapshot_path(self, extract: str, stamp: str) -> str:
        return f"{self.root}/snapshots/{extract}/run_ts={stamp}"

    def write_snapshot(self, extract: str, df: DataFrame, stamp: str | None = None) -> str:
        """Write ``df`` as a new snapshot; refuse (do not publish) an empty one.

        Rows are counted once written, as looking for a first one would run the joins
        behind ``df`` twice."""
        stamp = stamp or new_stamp()
        path = self.snapshot_path(extract, stamp)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        written = self.spark.read.parquet(path)
        rows = written.count()
        if rows == 0:
            raise EmptyExtractError(f"extract {extract} has no rows; snapshot not published")
        self.commit("snapshot", extract, None, stamp, rows, len(written.columns))
        return stamp

    def latest_snapshot(self, extract: str) -> DataFrame | None:
        stamp = self.newest_stamp("snapshot", extract)
        if stamp is None:
            return None
        return self.spark.read.parquet(self.snapshot_path(extract, stamp))

    # --- result tables --------------------------------------------------------------

    def result_path(self, name: str, stamp: str) -> str:
        return f"{self.root}/results/{name}/run_ts={stamp}"

    def write_result(self, name: str, analysis_type: str, df: DataFrame, stamp: str) -> int:
        """Store one result table under the run stamp; returns its row count."""
        path = self.result_path(name, stamp)
        (df.withColumn("analysis_type", F.lit(analysis_type))
         .write.mode("overwrite").parquet(path))
        written = self.spark.read.parquet(path)
        rows = written.count()
        self.commit("result", name, analysis_type, stamp, rows, len(written.columns) - 1)
        return rows

    def latest_result(self, name: str) -> DataFrame | None:
        stamp = self.newest_stamp("result", name)
        if stamp is None:
            return None
        return self.result(name, stamp)

    def result(self, name: str, stamp: str) -> DataFrame:
        """The result table stored under this run stamp."""
        return self.spark.read.parquet(self.result_path(name, stamp)).drop("analysis_type")

    # --- models --------------------------------------------------------------------

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"
