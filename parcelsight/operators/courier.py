"""Courier performance analysis.

Per-courier statistics and an efficiency score, the top performers, regional
and city roll-ups, headline numbers, delivery-time percentiles and a monthly
regional series. Inputs are courier-delivery extract rows (see
:func:`parcelsight.sources.extracts.courier_delivery`).

Scale notes: every roll-up is a single hash aggregate with map-side partial
aggregation, so a courier carrying a large share of all rows is combined on
the map side before the shuffle. Medians and percentiles are exact
(``percentile`` keeps a value → count map, bounded by the number of distinct
minute values); :func:`approx_region_stats` gives the sketch-based variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.functions import sqltext
from parcelsight.functions.columns import exact_avg, exact_sum, number_or_zero, r2
from parcelsight.operators.common import percentiles, top_k

# Efficiency score of a courier, from its already rounded statistics.
COURIER_SCORE_SQL = ("CASE WHEN avg_delivery_time + 1 <> 0 THEN 0.3 * total_deliveries"
                     " + 0.4 * 100 / (avg_delivery_time + 1) + 0.3 * total_improvement END")

PERCENTILES = [25, 50, 75, 90, 95]


def coerce_numbers(cd: DataFrame) -> DataFrame:
    """Delivery time, improvement, weight and size as doubles, unreadable or null → 0."""
    return cd.select(
        *[c for c in cd.columns if c not in ("delivery_time_minutes", "improvement_minutes",
                                             "parcel_weight", "parcel_size")],
        F.coalesce(F.col("delivery_time_minutes").cast("double"), F.lit(0.0))
        .alias("delivery_time_minutes"),
        F.coalesce(F.col("improvement_minutes").cast("double"), F.lit(0.0))
        .alias("improvement_minutes"),
        F.coalesce(F.col("parcel_weight").cast("double"), F.lit(0.0)).alias("parcel_weight"),
        (number_or_zero("parcel_size") if dict(cd.dtypes)["parcel_size"] == "string"
         else F.coalesce(F.col("parcel_size").cast("double"), F.lit(0.0))).alias("parcel_size"))


def courier_performance(cd: DataFrame) -> DataFrame:
    """One row per (courier_id, courier_name) with delivery statistics and score."""
    t = F.col("delivery_time_minutes")
    stats = (coerce_numbers(cd)
             .where(F.col("courier_name").isNotNull())
             .groupBy("courier_id", "courier_name")
             .agg(F.count(F.lit(1)).alias("total_deliveries"),
                  r2(F.avg(t)).alias("avg_delivery_time"),
                  r2(F.median(t)).alias("median_delivery_time"),
                  r2(F.coalesce(F.stddev_samp(t), F.lit(0.0))).alias("std_delivery_time"),
                  r2(F.min(t)).alias("min_delivery_time"),
                  r2(F.max(t)).alias("max_delivery_time"),
                  r2(F.avg("improvement_minutes")).alias("avg_improvement"),
                  r2(F.sum("improvement_minutes")).alias("total_improvement"),
                  r2(exact_avg("parcel_weight")).alias("avg_parcel_weight"),
                  r2(exact_sum("parcel_weight")).alias("total_weight_delivered"),
                  r2(exact_avg("parcel_size")).alias("avg_parcel_size")))
    return stats.withColumn("efficiency_score", r2(F.expr(COURIER_SCORE_SQL)))


def top_performers(perf: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` couriers with the highest score, ranked 1..k (ties by id, name)."""
    return top_k(perf, "efficiency_score", ["courier_id", "courier_name"], k)


def by_region(cd: DataFrame) -> DataFrame:
    """Deliveries, mean delivery time (null as 0) and distinct couriers per region."""
    return (cd.where(F.col("region_name").isNotNull())
            .groupBy("region_name")
            .agg(F.count(F.lit(1)).alias("total_deliveries"),
                 r2(F.avg(F.coalesce(F.col("delivery_time_minutes").cast("double"),
                                     F.lit(0.0)))).alias("avg_delivery_time"),
                 F.count_distinct("courier_id").alias("unique_couriers")))


def by_city(cd: DataFrame) -> DataFrame:
    """As :func:`by_region`, per (city, region)."""
    return (cd.where(F.col("city_name").isNotNull() & F.col("region_name").isNotNull())
            .groupBy("city_name", "region_name")
            .agg(F.count(F.lit(1)).alias("total_deliveries"),
                 r2(F.avg(F.coalesce(F.col("delivery_time_minutes").cast("double"),
                                     F.lit(0.0)))).alias("avg_delivery_time"),
                 F.count_distinct("courier_id").alias("unique_couriers")))


def general_stats(cd: DataFrame) -> DataFrame:
    """Exactly one row of headline numbers over all courier deliveries.

    Deliveries are summed per courier and city first, so that only those sums are
    copied for the distinct counts.
    """
    sums = coerce_numbers(cd).groupBy("courier_id", "region_name", "city_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("delivery_time_minutes").alias("time"),
        F.sum("improvement_minutes").alias("improvement"))
    n = F.sum("n")
    return sums.agg(
        F.count_distinct("courier_id").alias("total_couriers"),
        F.coalesce(n, F.lit(0)).alias("total_deliveries"),
        (F.sum("time") / n).alias("avg_delivery_time"),
        F.count_distinct("region_name").alias("total_regions"),
        F.count_distinct("city_name").alias("total_cities"),
        (F.sum("improvement") / n).alias("avg_improvement"))


def time_percentiles(cd: DataFrame, points: list[int] = PERCENTILES) -> DataFrame:
    """Exact interpolated percentiles of delivery time (nulls dropped)."""
    return percentiles(cd, "delivery_time_minutes", points)


def approx_region_stats(cd: DataFrame, rsd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based distinct couriers and median time per region.

    HyperLogLog++ (``rsd`` relative standard deviation) and a Greenwald-Khanna
    quantile summary (rank error at most n / ``accuracy``) keep per-group state
    small and fixed, whatever the number of deliveries in a region.
    """
    return (cd.where(F.col("region_name").isNotNull())
            .groupBy("region_name")
            .agg(F.count(F.lit(1)).alias("total_deliveries"),
                 F.approx_count_distinct("courier_id", rsd).alias("approx_couriers"),
                 F.percentile_approx(F.coalesce(F.col("delivery_time_minutes").cast("double"),
                                                F.lit(0.0)), 0.5, accuracy)
                 .alias("approx_median_time")))


def region_month(cd: DataFrame) -> DataFrame:
    """Monthly (yyyymm of the issue date) volume and mean time per region."""
    return (cd.where(F.col("region_name").isNotNull() & F.col("issue_date_id").isNotNull())
            .withColumn("month", (F.col("issue_date_id") / 100).cast("int"))
            .groupBy("region_name", "month")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("courier_id").alias("couriers"),
                 r2(F.avg(F.coalesce(F.col("delivery_time_minutes").cast("double"),
                                     F.lit(0.0)))).alias("avg_delivery_time"),
                 F.coalesce(F.sum("improvement_minutes"), F.lit(0)).cast("bigint")
                 .alias("total_improvement")))


# ---------------------------------------------------------------------------
# Reference statements for the tests (DuckDB over the warehouse tables).

COURIER_PERFORMANCE_SQL = sqltext.with_cd(f"""
, perf AS (
  SELECT courier_id, courier_name, CAST(count(*) AS BIGINT) AS total_deliveries,
         {sqltext.r2('avg(delivery_time_minutes)')} AS avg_delivery_time,
         {sqltext.r2('median(delivery_time_minutes)')} AS median_delivery_time,
         {sqltext.r2('coalesce(stddev_samp(delivery_time_minutes), 0)')} AS std_delivery_time,
         {sqltext.r2('min(delivery_time_minutes)')} AS min_delivery_time,
         {sqltext.r2('max(delivery_time_minutes)')} AS max_delivery_time,
         {sqltext.r2('avg(improvement_minutes)')} AS avg_improvement,
         {sqltext.r2('sum(improvement_minutes)')} AS total_improvement,
         {sqltext.r2(sqltext.xavg('parcel_weight'))} AS avg_parcel_weight,
         {sqltext.r2(sqltext.xsum('parcel_weight'))} AS total_weight_delivered,
         {sqltext.r2(sqltext.xavg('parcel_size'))} AS avg_parcel_size
  FROM cd WHERE courier_name IS NOT NULL GROUP BY courier_id, courier_name)
SELECT *, {sqltext.r2(COURIER_SCORE_SQL)} AS efficiency_score FROM perf
""")

COURIER_TOP_PERFORMERS_SQL = (
    "WITH p AS (" + COURIER_PERFORMANCE_SQL + ")\n"
    "SELECT CAST(row_number() OVER (ORDER BY efficiency_score DESC NULLS LAST, courier_id,"
    " courier_name) AS INTEGER) AS rank, * FROM p"
    " ORDER BY efficiency_score DESC NULLS LAST, courier_id, courier_name LIMIT 10")

COURIER_BY_REGION_SQL = sqltext.with_cd(f"""
SELECT region_name, CAST(count(*) AS BIGINT) AS total_deliveries,
       {sqltext.r2('avg(delivery_time_minutes)')} AS avg_delivery_time,
       CAST(count(DISTINCT courier_id) AS BIGINT) AS unique_couriers
FROM cd WHERE region_name IS NOT NULL GROUP BY region_name
""")

COURIER_BY_CITY_SQL = sqltext.with_cd(f"""
SELECT city_name, region_name, CAST(count(*) AS BIGINT) AS total_deliveries,
       {sqltext.r2('avg(delivery_time_minutes)')} AS avg_delivery_time,
       CAST(count(DISTINCT courier_id) AS BIGINT) AS unique_couriers
FROM cd WHERE city_name IS NOT NULL AND region_name IS NOT NULL GROUP BY city_name, region_name
""")

COURIER_GENERAL_STATS_SQL = sqltext.with_cd("""
SELECT CAST(count(DISTINCT courier_id) AS BIGINT) AS total_couriers,
       CAST(count(*) AS BIGINT) AS total_deliveries,
       avg(delivery_time_minutes) AS avg_delivery_time,
       CAST(count(DISTINCT region_name) AS BIGINT) AS total_regions,
       CAST(count(DISTINCT city_name) AS BIGINT) AS total_cities,
       avg(improvement_minutes) AS avg_improvement
FROM cd
""")

COURIER_TIME_PERCENTILES_SQL = sqltext.with_cd("""
, v AS (SELECT CAST(delivery_time_minutes AS DOUBLE) AS t FROM cd_raw
        WHERE delivery_time_minutes IS NOT NULL),
q AS (SELECT quantile_cont(t, [0.25, 0.5, 0.75, 0.9, 0.95]) AS qs FROM v HAVING count(*) > 0)
SELECT CAST(p.percentile AS INTEGER) AS percentile, q.qs[p.i] AS value
FROM q, (SELECT unnest([25, 50, 75, 90, 95]) AS percentile, unnest([1, 2, 3, 4, 5]) AS i) p
""")

COURIER_REGION_MONTH_SQL = sqltext.with_cd(f"""
SELECT region_name, CAST(issue_date_id // 100 AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT courier_id) AS BIGINT) AS couriers,
       {sqltext.r2('avg(delivery_time_minutes)')} AS avg_delivery_time,
       CAST(sum(improvement_minutes) AS BIGINT) AS total_improvement
FROM cd WHERE region_name IS NOT NULL AND issue_date_id IS NOT NULL
GROUP BY region_name, issue_date_id // 100
""")
