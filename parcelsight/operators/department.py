"""Department workload per period.

Inputs are prepared periodic rows (DP′, see :mod:`parcelsight.operators.periodic`).
Scores are computed from already rounded aggregates, as the published
figures are; group keys with a null part are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.functions import sqltext
from parcelsight.functions.columns import r2, weighted_avg
from parcelsight.functions.measures import row_mean
from parcelsight.operators.common import consecutive_changes, keys_present, top_k_per_group

WORKLOAD_KEYS = ["period", "department_id", "department_number", "department_type"]

# Deliveries per day with a zero-day period counted as one day.
PER_DAY_SQL = ("total_deliveries / CASE WHEN period_days = 0 THEN 1 ELSE period_days END")
WORKLOAD_SCORE_SQL = ("0.4 * deliveries_per_day + 0.3 * avg_processing_time"
                      " + 0.3 * avg_share_percentage")


def _avg_time():
    return r2(row_mean("processing_time_hours")).alias("avg_processing_time")


def period_workload(dpz: DataFrame) -> DataFrame:
    agg = (keys_present(dpz, WORKLOAD_KEYS).groupBy(*WORKLOAD_KEYS)
           .agg(F.sum("deliveries_count").alias("total_deliveries"),
                _avg_time(),
                r2(row_mean("deliveries_share_percentage")).alias("avg_share_percentage"),
                F.count_distinct("parcel_type_id").alias("parcel_types_handled"),
                F.max_by("period_duration_days", "delivery_id").alias("period_days")))
    with_rate = agg.withColumn("deliveries_per_day", r2(F.expr(PER_DAY_SQL)))
    return with_rate.withColumn("period_workload_score", r2(F.expr(WORKLOAD_SCORE_SQL)))


def trends(dpz: DataFrame) -> DataFrame:
    keys = ["department_id", "department_number", "period"]
    return (keys_present(dpz, keys).groupBy(*keys)
            .agg(F.sum("deliveries_count").alias("total_deliveries"), _avg_time(),
                 r2(row_mean("deliveries_share_percentage")).alias("avg_share_percentage")))


def period_summary(dpz: DataFrame) -> DataFrame:
    return (dpz.where(F.col("period").isNotNull()).groupBy("period")
            .agg(F.sum("deliveries_count").alias("total_deliveries"), _avg_time(),
                 F.count_distinct("department_id").alias("active_departments"),
                 F.count_distinct("parcel_type_id").alias("parcel_types"),
                 F.count_distinct("transport_body_type_id").alias("transport_types")))


def top_busy(workload: DataFrame, k: int = 5) -> DataFrame:
    return top_k_per_group(workload, "period", "period_workload_score",
                           ["department_id", "department_number", "department_type"], k)


def type_by_period(dpz: DataFrame) -> DataFrame:
    keys = ["period", "department_type"]
    return (keys_present(dpz, keys).groupBy(*keys)
            .agg(F.sum("deliveries_count").alias("total_deliveries"), _avg_time(),
                 F.count_distinct("department_id").alias("departments_count")))


def region_by_period(dpz: DataFrame) -> DataFrame:
    keys = ["period", "department_region"]
    return (keys_present(dpz, keys).groupBy(*keys)
            .agg(F.sum("deliveries_count").alias("total_deliveries"), _avg_time(),
                 F.count_distinct("department_id").alias("departments_count"),
                 F.count_distinct("parcel_type_id").alias("parcel_types")))


def period_comparison(summary: DataFrame) -> DataFrame:
    return consecutive_changes(summary, diffs={
        "total_deliveries": "deliveries_change",
        "avg_processing_time": "processing_time_change",
        "active_departments": "departments_change"})


def city_by_period(dpz: DataFrame) -> DataFrame:
    keys = ["period", "department_city", "department_region"]
    return (keys_present(dpz, keys).groupBy(*keys)
            .agg(F.sum("deliveries_count").alias("total_deliveries"), _avg_time(),
                 F.count_distinct("department_id").alias("departments_count")))


def general_stats(dpz: DataFrame) -> DataFrame:
    return dpz.agg(
        F.count_distinct("period").alias("total_periods"),
        F.count_distinct("department_id").alias("total_departments"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum("deliveries_count"), F.lit(0)).cast("bigint").alias("total_deliveries"),
        row_mean("processing_time_hours").alias("avg_processing_time"),
        F.count_distinct("department_region").alias("total_regions"),
        F.count_distinct("department_city").alias("total_cities"),
        F.count_distinct("parcel_type_name").alias("parcel_types"),
        F.count_distinct("transport_type_name").alias("transport_types"),
        F.count_distinct("department_type").alias("department_types"),
        weighted_avg("period_duration_days", "row_count").alias("avg_period_duration"))


# ---------------------------------------------------------------------------
# Reference statements for the tests (DuckDB over the warehouse tables).

_T = sqltext.r2(sqltext.xavg('processing_time_hours')) + " AS avg_processing_time"

DEPT_PERIOD_WORKLOAD_SQL = sqltext.with_dp(f"""
, agg AS (
  SELECT period, department_id, department_number, department_type,
         CAST(sum(deliveries_count) AS BIGINT) AS total_deliveries, {_T},
         {sqltext.r2(sqltext.xavg('deliveries_share_percentage'))} AS avg_share_percentage,
         CAST(count(DISTINCT parcel_type_id) AS BIGINT) AS parcel_types_handled,
         arg_max(period_duration_days, delivery_id) AS period_days
  FROM dpz WHERE period IS NOT NULL AND department_id IS NOT NULL
    AND department_number IS NOT NULL AND department_type IS NOT NULL
  GROUP BY period, department_id, department_number, department_type),
rate AS (SELECT *, {sqltext.r2(PER_DAY_SQL)} AS deliveries_per_day FROM agg)
SELECT *, {sqltext.r2(WORKLOAD_SCORE_SQL)} AS period_workload_score FROM rate
""")

DEPT_TRENDS_SQL = sqltext.with_dp(f"""
SELECT department_id, department_number, period,
       CAST(sum(deliveries_count) AS BIGINT) AS total_deliveries, {_T},
       {sqltext.r2(sqltext.xavg('deliveries_share_percentage'))} AS avg_share_percentage
FROM dpz WHERE department_id IS NOT NULL AND department_number IS NOT NULL AND period IS NOT NULL
GROUP BY department_id, department_number, period
""")

DEPT_PERIOD_SUMMARY_SQL = sqltext.with_dp(f"""
SELECT period, CAST(sum(deliveries_count) AS BIGINT) AS total_deliveries, {_T},
       CAST(count(DISTINCT department_id) AS BIGINT) AS active_departments,
       CAST(count(DISTINCT parcel_type_id) AS BIGINT) AS parcel_types,
       CAST(count(DISTINCT transport_body_type_id) AS BIGINT) AS transport_types
FROM dpz WHERE period IS NOT NULL GROUP BY period
""")

DEPT_TOP_BUSY_SQL = (
    "WITH w AS (" + DEPT_PERIOD_WORKLOAD_SQL + "),\n"
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY "
    "period_workload_score DESC NULLS LAST, department_id, department_number, department_type)"
    " AS INTEGER) AS rank FROM w)\n"
    "SELECT period, rank, department_id, department_number, department_type, total_deliveries,"
    " avg_processing_time, avg_share_percentage, parcel_types_handled, period_days,"
    " deliveries_per_day, period_workload_score FROM r WHERE rank <= 5")

DEPT_TYPE_BY_PERIOD_SQL = sqltext.with_dp(f"""
SELECT period, department_type, CAST(sum(deliveries_count) AS BIGINT) AS total_deliveries, {_T},
       CAST(count(DISTINCT department_id) AS BIGINT) AS departments_count
FROM dpz WHERE period IS NOT NULL AND department_type IS NOT NULL GROUP BY period, department_type
""")

DEPT_REGION_BY_PERIOD_SQL = sqltext.with_dp(f"""
SELECT period, department_region, CAST(sum(deliveries_count) AS BIGINT) AS total_deliveries, {_T},
       CAST(count(DISTINCT department_id) AS BIGINT) AS departments_count,
       CAST(count(DISTINCT parcel_type_id) AS BIGINT) AS parcel_types
FROM dpz WHERE period IS NOT NULL AND department_region IS NOT NULL
GROUP BY period, department_region
""")

DEPT_PERIOD_COMPARISON_SQL = (
    "WITH s AS (" + DEPT_PERIOD_SUMMARY_SQL + "),\n"
    "l AS (SELECT period AS current_period, lag(period) OVER (ORDER BY period) AS previous_period,"
    " total_deliveries - lag(total_deliveries) OVER (ORDER BY period) AS deliveries_change,"
    " avg_processing_time - lag(avg_processing_time) OVER (ORDER BY period)"
    " AS processing_time_change,"
    " active_departments - lag(active_departments) OVER (ORDER BY period) AS departments_change"
    " FROM s)\n"
    "SELECT previous_period || '_to_' || current_period AS period_change, previous_period,"
    " current_period, CAST(deliveries_change AS BIGINT) AS deliveries_change,"
    " processing_time_change, CAST(departments_change AS BIGINT) AS departments_change"
    " FROM l WHERE previous_period IS NOT NULL")

DEPT_CITY_BY_PERIOD_SQL = sqltext.with_dp(f"""
SELECT period, department_city, department_region,
       CAST(sum(deliveries_count) AS BIGINT) AS total_deliveries, {_T},
       CAST(count(DISTINCT department_id) AS BIGINT) AS departments_count
FROM dpz WHERE period IS NOT NULL AND department_city IS NOT NULL AND department_region IS NOT NULL
GROUP BY period, department_city, department_region
""")

DEPT_GENERAL_STATS_SQL = sqltext.with_dp(f"""
SELECT CAST(count(DISTINCT period) AS BIGINT) AS total_periods,
       CAST(count(DISTINCT department_id) AS BIGINT) AS total_departments,
       CAST(count(*) AS BIGINT) AS total_records,
       CAST(coalesce(sum(deliveries_count), 0) AS BIGINT) AS total_deliveries,
       {sqltext.xavg('processing_time_hours')} AS avg_processing_time,
       CAST(count(DISTINCT department_region) AS BIGINT) AS total_regions,
       CAST(count(DISTINCT department_city) AS BIGINT) AS total_cities,
       CAST(count(DISTINCT parcel_type_name) AS BIGINT) AS parcel_types,
       CAST(count(DISTINCT transport_type_name) AS BIGINT) AS transport_types,
       CAST(count(DISTINCT department_type) AS BIGINT) AS department_types,
       avg(period_duration_days) AS avg_period_duration
FROM dpz
""")
