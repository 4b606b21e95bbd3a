"""Transport use per period.

Inputs are prepared periodic rows (DP′). The utilization score and the
efficiency ratio are computed from already rounded aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.functions import sqltext
from parcelsight.functions.columns import plain_number, r2, weighted_avg
from parcelsight.functions.measures import row_mean
from parcelsight.operators.common import consecutive_changes, keys_present, top_k_per_group

USAGE_KEYS = ["period", "transport_body_type_id", "transport_type_name"]
UTILIZATION_SQL = ("0.4 * total_deliveries + 0.3 * departments_served"
                   " + 0.3 * avg_share_percentage")
EFFICIENCY_RATIO_SQL = ("CASE WHEN avg_processing_time + 0.1 <> 0 THEN "
                        "total_deliveries / (avg_processing_time + 0.1) END")

_H = "processing_time_hours"


def _time():
    return r2(row_mean(_H)).alias("avg_processing_time")


def _share():
    return r2(row_mean("deliveries_share_percentage")).alias("avg_share_percentage")


def period_usage(dpz: DataFrame) -> DataFrame:
    agg = (keys_present(dpz, USAGE_KEYS).groupBy(*USAGE_KEYS)
           .agg(F.sum("deliveries_count").alias("total_deliveries"), _time(), _share(),
                F.count_distinct("department_id").alias("departments_served"),
                F.count_distinct("parcel_type_id").alias("parcel_types_handled"),
                F.sum("row_count").alias("total_records")))
    return agg.withColumn("period_utilization_score", r2(F.expr(UTILIZATION_SQL)))


def trends(dpz: DataFrame) -> DataFrame:
    keys = ["transport_type_name", "period"]
    return (keys_present(dpz, keys).groupBy(*keys)
            .agg(F.sum("deliveries_count").alias("total_deliveries"), _time(), _share(),
                 F.count_distinct("department_id").alias("departments_served")))


def efficiency(dpz: DataFrame) -> DataFrame:
    keys = ["period", "transport_type_name"]
    agg = (keys_present(dpz, keys).groupBy(*keys)
           .agg(F.sum("deliveries_count").alias("total_deliveries"), _time(), _share()))
    return agg.withColumn("efficiency_ratio", r2(F.expr(EFFICIENCY_RATIO_SQL)))


def efficient_by_period(eff: DataFrame, k: int = 3) -> DataFrame:
    return top_k_per_group(eff, "period", "efficiency_ratio", ["transport_type_name"], k)


def parcel_by_period(dpz: DataFrame) -> DataFrame:
    keys = ["period", "transport_type_name", "parcel_type_name"]
    return (keys_present(dpz, keys)
            .withColumn("w", F.coalesce(F.col("parcel_max_weight"), F.lit(0.0)))
            .withColumn("s", F.coalesce(plain_number("parcel_max_size"), F.lit(0.0)))
            .groupBy(*keys)
            .agg(F.sum("deliveries_count").alias("total_deliveries"), _time(),
                 r2(weighted_avg("w", "row_count")).alias("avg_parcel_weight"),
                 r2(weighted_avg("s", "row_count")).alias("avg_parcel_size"),
                 F.count_distinct("department_id").alias("departments_served")))


def region_by_period(dpz: DataFrame) -> DataFrame:
    keys = ["period", "transport_type_name", "department_region"]
    return (keys_present(dpz, keys).groupBy(*keys)
            .agg(F.sum("deliveries_count").alias("total_deliveries"), _time(),
                 F.count_distinct("department_id").alias("departments_count"),
                 F.count_distinct("parcel_type_id").alias("parcel_types_handled")))


def dept_by_period(dpz: DataFrame) -> DataFrame:
    keys = ["period", "department_id", "department_number"]
    return (keys_present(dpz, keys).groupBy(*keys)
            .agg(F.count_distinct("transport_body_type_id").alias("transport_types_used"),
                 F.sum("deliveries_count").alias("total_deliveries"), _time(),
                 F.count_distinct("parcel_type_id").alias("parcel_types_handled")))


def changes(dpz: DataFrame) -> DataFrame:
    per_period = (dpz.where(F.col("period").isNotNull()).groupBy("period")
                  .agg(F.sum("deliveries_count").alias("deliveries"), _time(),
                       F.count_distinct("transport_body_type_id").alias("transports"),
                       F.count_distinct("department_id").alias("departments")))
    return consecutive_changes(per_period, diffs={
        "deliveries": "deliveries_change",
        "avg_processing_time": "processing_time_change",
        "transports": "transport_types_change",
        "departments": "departments_change"})


def most_used(usage: DataFrame, k: int = 5) -> DataFrame:
    return top_k_per_group(usage, "period", "period_utilization_score",
                           ["transport_body_type_id", "transport_type_name"], k)


def general_stats(dpz: DataFrame) -> DataFrame:
    return dpz.agg(
        F.count_distinct("period").alias("total_periods"),
        F.count_distinct("transport_type_name").alias("total_transport_types"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum("deliveries_count"), F.lit(0)).cast("bigint").alias("total_deliveries"),
        row_mean(_H).alias("avg_processing_time"),
        F.count_distinct("department_id").alias("departments_using_transport"),
        F.count_distinct("parcel_type_name").alias("parcel_types_transported"),
        F.count_distinct("department_region").alias("regions_served"),
        row_mean("deliveries_share_percentage").alias("avg_share_percentage"))


# ---------------------------------------------------------------------------
# Reference statements for the tests (DuckDB over the warehouse tables).

_T = sqltext.r2(sqltext.xavg('processing_time_hours')) + " AS avg_processing_time"
_S = sqltext.r2(sqltext.xavg('deliveries_share_percentage')) + " AS avg_share_percentage"
_D = "CAST(sum(deliveries_count) AS BIGINT) AS total_deliveries"

TRANSPORT_PERIOD_USAGE_SQL = sqltext.with_dp(f"""
, agg AS (
  SELECT period, transport_body_type_id, transport_type_name, {_D}, {_T}, {_S},
         CAST(count(DISTINCT department_id) AS BIGINT) AS departments_served,
         CAST(count(DISTINCT parcel_type_id) AS BIGINT) AS parcel_types_handled,
         CAST(count(*) AS BIGINT) AS total_records
  FROM dpz WHERE period IS NOT NULL AND transport_body_type_id IS NOT NULL
    AND transport_type_name IS NOT NULL
  GROUP BY period, transport_body_type_id, transport_type_name)
SELECT *, {sqltext.r2(UTILIZATION_SQL)} AS period_utilization_score FROM agg
""")

TRANSPORT_TRENDS_SQL = sqltext.with_dp(f"""
SELECT transport_type_name, period, {_D}, {_T}, {_S},
       CAST(count(DISTINCT department_id) AS BIGINT) AS departments_served
FROM dpz WHERE transport_type_name IS NOT NULL AND period IS NOT NULL
GROUP BY transport_type_name, period
""")

TRANSPORT_EFFICIENCY_SQL = sqltext.with_dp(f"""
, agg AS (
  SELECT period, transport_type_name, {_D}, {_T}, {_S}
  FROM dpz WHERE period IS NOT NULL AND transport_type_name IS NOT NULL
  GROUP BY period, transport_type_name)
SELECT *, {sqltext.r2(EFFICIENCY_RATIO_SQL)} AS efficiency_ratio FROM agg
""")

TRANSPORT_EFFICIENT_BY_PERIOD_SQL = (
    "WITH e AS (" + TRANSPORT_EFFICIENCY_SQL + "),\n"
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY "
    "efficiency_ratio DESC NULLS LAST, transport_type_name) AS INTEGER) AS rank FROM e)\n"
    "SELECT period, rank, transport_type_name, total_deliveries, avg_processing_time,"
    " avg_share_percentage, efficiency_ratio FROM r WHERE rank <= 3")

TRANSPORT_PARCEL_BY_PERIOD_SQL = sqltext.with_dp(f"""
SELECT period, transport_type_name, parcel_type_name, {_D}, {_T},
       {sqltext.r2(sqltext.xavg('coalesce(parcel_max_weight, 0)'))} AS avg_parcel_weight,
       {sqltext.r2(sqltext.xavg('coalesce(' + sqltext.plain_number('parcel_max_size') + ', 0)'))}
           AS avg_parcel_size,
       CAST(count(DISTINCT department_id) AS BIGINT) AS departments_served
FROM dpz WHERE period IS NOT NULL AND transport_type_name IS NOT NULL
  AND parcel_type_name IS NOT NULL
GROUP BY period, transport_type_name, parcel_type_name
""")

TRANSPORT_REGION_BY_PERIOD_SQL = sqltext.with_dp(f"""
SELECT period, transport_type_name, department_region, {_D}, {_T},
       CAST(count(DISTINCT department_id) AS BIGINT) AS departments_count,
       CAST(count(DISTINCT parcel_type_id) AS BIGINT) AS parcel_types_handled
FROM dpz WHERE period IS NOT NULL AND transport_type_name IS NOT NULL
  AND department_region IS NOT NULL
GROUP BY period, transport_type_name, department_region
""")

TRANSPORT_DEPT_BY_PERIOD_SQL = sqltext.with_dp(f"""
SELECT period, department_id, department_number,
       CAST(count(DISTINCT transport_body_type_id) AS BIGINT) AS transport_types_used, {_D}, {_T},
       CAST(count(DISTINCT parcel_type_id) AS BIGINT) AS parcel_types_handled
FROM dpz WHERE period IS NOT NULL AND department_id IS NOT NULL AND department_number IS NOT NULL
GROUP BY period, department_id, department_number
""")

TRANSPORT_CHANGES_SQL = sqltext.with_dp(f"""
, p AS (
  SELECT period, sum(deliveries_count) AS deliveries, {_T},
         count(DISTINCT transport_body_type_id) AS transports,
         count(DISTINCT department_id) AS departments
  FROM dpz WHERE period IS NOT NULL GROUP BY period),
l AS (
  SELECT period AS current_period, lag(period) OVER (ORDER BY period) AS previous_period,
         deliveries - lag(deliveries) OVER (ORDER BY period) AS d1,
         avg_processing_time - lag(avg_processing_time) OVER (ORDER BY period) AS d2,
         transports - lag(transports) OVER (ORDER BY period) AS d3,
         departments - lag(departments) OVER (ORDER BY period) AS d4
  FROM p)
SELECT previous_period || '_to_' || current_period AS period_change, previous_period,
       current_period, CAST(d1 AS BIGINT) AS deliveries_change, d2 AS processing_time_change,
       CAST(d3 AS BIGINT) AS transport_types_change, CAST(d4 AS BIGINT) AS departments_change
FROM l WHERE previous_period IS NOT NULL
""")

TRANSPORT_MOST_USED_SQL = (
    "WITH u AS (" + TRANSPORT_PERIOD_USAGE_SQL + "),\n"
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY "
    "period_utilization_score DESC NULLS LAST, transport_body_type_id, transport_type_name)"
    " AS INTEGER) AS rank FROM u)\n"
    "SELECT period, rank, transport_body_type_id, transport_type_name, total_deliveries,"
    " avg_processing_time, avg_share_percentage, departments_served, parcel_types_handled,"
    " total_records, period_utilization_score FROM r WHERE rank <= 5")

TRANSPORT_GENERAL_STATS_SQL = sqltext.with_dp(f"""
SELECT CAST(count(DISTINCT period) AS BIGINT) AS total_periods,
       CAST(count(DISTINCT transport_type_name) AS BIGINT) AS total_transport_types,
       CAST(count(*) AS BIGINT) AS total_records,
       CAST(coalesce(sum(deliveries_count), 0) AS BIGINT) AS total_deliveries,
       {sqltext.xavg('processing_time_hours')} AS avg_processing_time,
       CAST(count(DISTINCT department_id) AS BIGINT) AS departments_using_transport,
       CAST(count(DISTINCT parcel_type_name) AS BIGINT) AS parcel_types_transported,
       CAST(count(DISTINCT department_region) AS BIGINT) AS regions_served,
       {sqltext.xavg('deliveries_share_percentage')} AS avg_share_percentage
FROM dpz
""")
