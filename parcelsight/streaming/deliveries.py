"""Structured Streaming jobs over arriving warehouse facts.

* :func:`start_courier_ingest` — enrich each arriving courier delivery with
  its courier, location and parcel and append it once to a Parquet sink.
* :func:`start_daily_region_deliveries` — running daily deliveries and mean
  delivery time per region, late rows included.
* :func:`start_period_current_totals` — monthly deliveries per department,
  where a restated periodic row replaces the row it restates.

All three read Parquet files arriving in a landing folder with an explicit
schema, keep their progress and state in a checkpoint folder (restart neither
loses nor double counts), and stop when started with ``available_now=True``
once everything present has been processed.

Aggregates are written with ``foreachBatch`` into a changelog table whose
partitions are keyed by micro-batch id: a replayed batch overwrites its own
partition, so sink writes are idempotent; :func:`current_rows` reads the
newest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelsight.functions.columns import r2
from parcelsight.sources.extracts import COURIER_DELIVERY_COLUMNS
from parcelsight.sources.warehouse import SCHEMAS, Warehouse

BATCH_COL = "_batch_id"


def read_fact_stream(spark: SparkSession, landing: str, table: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _enrich(deliveries: DataFrame, wh: Warehouse) -> DataFrame:
    """Stream-static inner joins with the dimensions."""
    courier = wh.dimension("courier_dim", "courier_id", "full_name", "phone")
    location = wh.dimension("location_dim", "location_id", "city_name", "region_name",
                            "country_name")
    parcel = wh.dimension("parcel_dim", "parcel_id", "description", "weight", "size")
    joined = (deliveries.join(location, "location_id").join(courier, "courier_id")
              .join(parcel, "parcel_id"))
    return joined.select(
        "courier_delivery_id", "courier_id", F.col("full_name").alias("courier_name"),
        F.col("phone").alias("courier_phone"), "location_id", "city_name", "region_name",
        "country_name", "parcel_id", F.col("description").alias("parcel_description"),
        F.col("weight").alias("parcel_weight"), F.col("size").alias("parcel_size"),
        F.col("delivery_duration").alias("delivery_time_minutes"),
        F.col("previous_delta_delivery_duration").alias("improvement_minutes"),
        "recive_date_id", "issue_date_id")


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def distinct_deliveries(facts: DataFrame) -> DataFrame:
    """Each courier_delivery_id once.

    Every id seen stays in the state store, so a repeat is dropped however far
    apart it arrives and no late row is lost.
    """
    return facts.dropDuplicates(["courier_delivery_id"])


def start_courier_ingest(spark: SparkSession, landing: str, warehouse_root: str, sink: str,
                         checkpoint: str, available_now: bool = True,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each distinct delivery once, enriched, to a Parquet sink."""
    facts = read_fact_stream(spark, landing, "courier_delivery_fact", files_per_trigger)
    rows = _enrich(distinct_deliveries(facts), Warehouse(spark, warehouse_root))
    writer = (rows.select(*COURIER_DELIVERY_COLUMNS).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append").option("path", sink))
    return _start(writer, available_now)


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(path))
    return write


def current_rows(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """The newest version of every key in a changelog table."""
    log = spark.read.parquet(changelog)
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    return (log.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
            .select(*keys, "_v.*"))


def start_daily_region_deliveries(spark: SparkSession, landing: str, warehouse_root: str,
                                  changelog: str, checkpoint: str, available_now: bool = True,
                                  files_per_trigger: int | None = None) -> StreamingQuery:
    """Running (issue day, region) counts and time totals, updated by late rows."""
    facts = read_fact_stream(spark, landing, "courier_delivery_fact", files_per_trigger)
    rows = _enrich(distinct_deliveries(facts), Warehouse(spark, warehouse_root))
    agg = (rows.where(F.col("issue_date_id").isNotNull() & F.col("region_name").isNotNull())
           .groupBy("issue_date_id", "region_name")
           .agg(F.count(F.lit(1)).alias("deliveries"),
                F.sum(F.coalesce(F.col("delivery_time_minutes"), F.lit(0)).cast("bigint"))
                .alias("total_time")))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_changelog_writer(changelog)))
    return _start(writer, available_now)


def daily_region_deliveries(spark: SparkSession, changelog: str) -> DataFrame:
    cur = current_rows(spark, changelog, ["issue_date_id", "region_name"])
    return cur.select("issue_date_id", "region_name", "deliveries",
                      r2(F.col("total_time") / F.col("deliveries")).alias("avg_delivery_time"))


# What a periodic row states deliveries for; a later row with the same key restates it.
PERIODIC_KEYS = ["department_id", "start_period_id", "parcel_type_id", "transport_body_type_id"]


def start_period_current_totals(spark: SparkSession, landing: str, changelog: str,
                                checkpoint: str, available_now: bool = True,
                                files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the current deliveries of each department, period, parcel type and
    transport; a restatement (later load, then larger id) replaces its earlier row.

    The state holds one row for each such key, however many restatements arrive.
    A null in a key counts as a value of its own.
    """
    facts = read_fact_stream(spark, landing, "delivery_periodic_fact", files_per_trigger)
    current = facts.groupBy(*PERIODIC_KEYS).agg(
        F.max_by(F.coalesce("deliveries_count", F.lit(0)).cast("bigint"), F.struct("loaded_at", "delivery_id"))
        .alias("deliveries"))
    writer = (current.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_changelog_writer(changelog)))
    return _start(writer, available_now)


def period_current_totals(spark: SparkSession, changelog: str) -> DataFrame:
    """Deliveries and current rows of each department and period."""
    return (current_rows(spark, changelog, PERIODIC_KEYS).groupBy("department_id", "start_period_id")
            .agg(F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("rows")))
