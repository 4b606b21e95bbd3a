"""Processing (dwell) time per period.

Inputs are prepared periodic rows (DP′). Statistics are rounded half-to-even
to two decimals; the complexity score and the efficiency ratio are computed
from the rounded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.functions import sqltext
from parcelsight.functions.columns import EXACT_DECIMAL, r2
from parcelsight.functions.measures import row_mean
from parcelsight.operators.common import attach_scalars, consecutive_changes, keys_present, top_k_per_group
from parcelsight.operators.quantiles import group_percentiles

PARCEL_KEYS = ["period", "parcel_type_name", "parcel_max_size", "parcel_max_weight"]
COMPLEXITY_SQL = "0.5 * avg_processing_time + 0.3 * std_processing_time + 0.2 * max_processing_time"
EFFICIENCY_RATIO_SQL = "total_deliveries / (avg_processing_time + 0.1)"
IMPROVEMENT_SQL = ("CASE WHEN prev__avg_processing_time + 0.1 <> 0 THEN 100 * "
                   "(prev__avg_processing_time - cur__avg_processing_time) / "
                   "(prev__avg_processing_time + 0.1) END")

_H = "processing_time_hours"


def _stats(extremes: bool = True) -> list:
    out = [r2(row_mean(_H)).alias("avg_processing_time"),
           r2(F.coalesce(F.stddev_samp(_H), F.lit(0.0))).alias("std_processing_time")]
    if extremes:
        out += [r2(F.min(_H)).alias("min_processing_time"),
                r2(F.max(_H)).alias("max_processing_time")]
    return out


def _with_median(figures: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``figures`` per ``keys`` with the median time, after the mean."""
    medians = group_percentiles(rows, keys, _H, {"_median": 0.5})
    columns = figures.columns
    at = columns.index("avg_processing_time") + 1
    return figures.join(medians, keys).select(
        *columns[:at], r2("_median").alias("median_processing_time"), *columns[at:])


def period_parcel(dpz: DataFrame) -> DataFrame:
    rows = keys_present(dpz, PARCEL_KEYS)
    agg = (rows.groupBy(*PARCEL_KEYS)
           .agg(*_stats(),
                F.sum("deliveries_count").alias("total_deliveries"),
                F.count_distinct("department_id").alias("departments_handling"),
                F.sum("row_count").alias("total_records")))
    return _with_median(agg, rows, PARCEL_KEYS).withColumn("period_complexity_score", r2(F.expr(COMPLEXITY_SQL)))


def trends(dpz: DataFrame) -> DataFrame:
    keys = ["parcel_type_name", "period"]
    return (keys_present(dpz, keys).groupBy(*keys)
            .agg(r2(row_mean(_H)).alias("avg_processing_time"),
                 F.sum("deliveries_count").alias("total_deliveries"),
                 F.count_distinct("department_id").alias("departments_handling")))


def period_comparison(dpz: DataFrame) -> DataFrame:
    rows = dpz.where(F.col("period").isNotNull())
    return _with_median(
        rows.groupBy("period").agg(
            *_stats(), F.sum("deliveries_count").alias("total_deliveries"),
            F.count_distinct("parcel_type_id").alias("parcel_types"),
            F.count_distinct("department_id").alias("departments")), rows, ["period"])


def complex_parcels(parcel: DataFrame, k: int = 5) -> DataFrame:
    return top_k_per_group(parcel, "period", "period_complexity_score",
                           ["parcel_type_name", "parcel_max_size", "parcel_max_weight"], k)


def dept_efficiency(dpz: DataFrame) -> DataFrame:
    keys = ["period", "department_id", "department_number"]
    agg = (keys_present(dpz, keys).groupBy(*keys)
           .agg(r2(row_mean(_H)).alias("avg_processing_time"),
                F.sum("deliveries_count").alias("total_deliveries"),
                F.count_distinct("parcel_type_id").alias("parcel_types_handled")))
    return agg.withColumn("efficiency_ratio", r2(F.expr(
        f"CASE WHEN avg_processing_time + 0.1 <> 0 THEN {EFFICIENCY_RATIO_SQL} END")))


def efficient_depts(eff: DataFrame, k: int = 5) -> DataFrame:
    return top_k_per_group(eff, "period", "efficiency_ratio",
                           ["department_id", "department_number"], k)


def region_by_period(dpz: DataFrame) -> DataFrame:
    keys = ["period", "department_region"]
    rows = keys_present(dpz, keys)
    return _with_median(
        rows.groupBy(*keys).agg(
            *_stats(extremes=False), F.sum("deliveries_count").alias("total_deliveries"),
            F.count_distinct("department_id").alias("departments_count"),
            F.count_distinct("parcel_type_id").alias("parcel_types_count")), rows, keys)


def period_changes(comparison: DataFrame) -> DataFrame:
    """Consecutive-period changes with the improvement percentage, all from the
    rounded per-period values and not rounded again."""
    return consecutive_changes(
        comparison,
        diffs={"avg_processing_time": "avg_processing_time_change",
               "total_deliveries": "deliveries_change",
               "departments": "departments_change"},
        extra={"improvement_percentage": F.expr(IMPROVEMENT_SQL)})


def general_stats(dpz: DataFrame) -> DataFrame:
    """Exactly one row of headline numbers.  Rows are summed per period, parcel type
    and department first, so that only those sums are copied for the distinct counts."""
    sums = dpz.groupBy("period", "parcel_type_name", "department_id", "department_region").agg(
        *[F.sum(c).alias(c) for c in ("row_count", f"{_H}_rows", "deliveries_count")],
        F.sum(F.col(_H).try_cast(EXACT_DECIMAL)).alias(_H), F.min(_H).alias("least"), F.max(_H).alias("most"))
    figures = sums.agg(
        F.count_distinct("period").alias("total_periods"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_records"),
        row_mean(_H).alias("avg_processing_time"),
        F.min("least").alias("min_processing_time"),
        F.max("most").alias("max_processing_time"),
        F.count_distinct("parcel_type_name").alias("total_parcel_types"),
        F.count_distinct("department_id").alias("total_departments"),
        F.coalesce(F.sum("deliveries_count"), F.lit(0)).cast("bigint").alias("total_deliveries"),
        F.count_distinct("department_region").alias("total_regions"))
    columns = figures.columns
    at = columns.index("avg_processing_time") + 1
    return attach_scalars(figures, group_percentiles(dpz, [], _H, {"median_processing_time": 0.5})).select(
        *columns[:at], "median_processing_time", *columns[at:])


# ---------------------------------------------------------------------------
# Reference statements for the tests (DuckDB over the warehouse tables).

_STATS = ", ".join([
    sqltext.r2(sqltext.xavg('processing_time_hours')) + " AS avg_processing_time",
    sqltext.r2("median(processing_time_hours)") + " AS median_processing_time",
    sqltext.r2("coalesce(stddev_samp(processing_time_hours), 0)") + " AS std_processing_time",
    sqltext.r2("min(processing_time_hours)") + " AS min_processing_time",
    sqltext.r2("max(processing_time_hours)") + " AS max_processing_time"])

PROC_PERIOD_PARCEL_SQL = sqltext.with_dp(f"""
, agg AS (
  SELECT period, parcel_type_name, parcel_max_size, parcel_max_weight, {_STATS},
         CAST(sum(deliveries_count) AS BIGINT) AS total_deliveries,
         CAST(count(DISTINCT department_id) AS BIGINT) AS departments_handling,
         CAST(count(*) AS BIGINT) AS total_records
  FROM dpz WHERE period IS NOT NULL AND parcel_type_name IS NOT NULL
    AND parcel_max_size IS NOT NULL AND parcel_max_weight IS NOT NULL
  GROUP BY period, parcel_type_name, parcel_max_size, parcel_max_weight)
SELECT *, {sqltext.r2(COMPLEXITY_SQL)} AS period_complexity_score FROM agg
""")

PROC_TRENDS_SQL = sqltext.with_dp(f"""
SELECT parcel_type_name, period, {sqltext.r2(sqltext.xavg('processing_time_hours'))} AS avg_processing_time,
       CAST(sum(deliveries_count) AS BIGINT) AS total_deliveries,
       CAST(count(DISTINCT department_id) AS BIGINT) AS departments_handling
FROM dpz WHERE parcel_type_name IS NOT NULL AND period IS NOT NULL
GROUP BY parcel_type_name, period
""")

PROC_PERIOD_COMPARISON_SQL = sqltext.with_dp(f"""
SELECT period, {_STATS}, CAST(sum(deliveries_count) AS BIGINT) AS total_deliveries,
       CAST(count(DISTINCT parcel_type_id) AS BIGINT) AS parcel_types,
       CAST(count(DISTINCT department_id) AS BIGINT) AS departments
FROM dpz WHERE period IS NOT NULL GROUP BY period
""")

PROC_COMPLEX_PARCELS_SQL = (
    "WITH p AS (" + PROC_PERIOD_PARCEL_SQL + "),\n"
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY "
    "period_complexity_score DESC NULLS LAST, parcel_type_name, parcel_max_size,"
    " parcel_max_weight) AS INTEGER) AS rank FROM p)\n"
    "SELECT period, rank, parcel_type_name, parcel_max_size, parcel_max_weight,"
    " avg_processing_time, median_processing_time, std_processing_time, min_processing_time,"
    " max_processing_time, total_deliveries, departments_handling, total_records,"
    " period_complexity_score FROM r WHERE rank <= 5")

PROC_DEPT_EFFICIENCY_SQL = sqltext.with_dp(f"""
, agg AS (
  SELECT period, department_id, department_number,
         {sqltext.r2(sqltext.xavg('processing_time_hours'))} AS avg_processing_time,
         CAST(sum(deliveries_count) AS BIGINT) AS total_deliveries,
         CAST(count(DISTINCT parcel_type_id) AS BIGINT) AS parcel_types_handled
  FROM dpz WHERE period IS NOT NULL AND department_id IS NOT NULL AND department_number IS NOT NULL
  GROUP BY period, department_id, department_number)
SELECT *, {sqltext.r2("CASE WHEN avg_processing_time + 0.1 <> 0 THEN " + EFFICIENCY_RATIO_SQL + " END")}
       AS efficiency_ratio FROM agg
""")

PROC_EFFICIENT_DEPTS_SQL = (
    "WITH e AS (" + PROC_DEPT_EFFICIENCY_SQL + "),\n"
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY "
    "efficiency_ratio DESC NULLS LAST, department_id, department_number) AS INTEGER) AS rank"
    " FROM e)\n"
    "SELECT period, rank, department_id, department_number, avg_processing_time,"
    " total_deliveries, parcel_types_handled, efficiency_ratio FROM r WHERE rank <= 5")

PROC_REGION_BY_PERIOD_SQL = sqltext.with_dp(f"""
SELECT period, department_region,
       {sqltext.r2(sqltext.xavg('processing_time_hours'))} AS avg_processing_time,
       {sqltext.r2('median(processing_time_hours)')} AS median_processing_time,
       {sqltext.r2('coalesce(stddev_samp(processing_time_hours), 0)')} AS std_processing_time,
       CAST(sum(deliveries_count) AS BIGINT) AS total_deliveries,
       CAST(count(DISTINCT department_id) AS BIGINT) AS departments_count,
       CAST(count(DISTINCT parcel_type_id) AS BIGINT) AS parcel_types_count
FROM dpz WHERE period IS NOT NULL AND department_region IS NOT NULL
GROUP BY period, department_region
""")

PROC_PERIOD_CHANGES_SQL = (
    "WITH c AS (" + PROC_PERIOD_COMPARISON_SQL + "),\n"
    "l AS (SELECT period AS current_period, lag(period) OVER (ORDER BY period) AS previous_period,"
    " avg_processing_time AS cur__avg_processing_time,"
    " lag(avg_processing_time) OVER (ORDER BY period) AS prev__avg_processing_time,"
    " total_deliveries - lag(total_deliveries) OVER (ORDER BY period) AS deliveries_change,"
    " departments - lag(departments) OVER (ORDER BY period) AS departments_change FROM c)\n"
    "SELECT previous_period || '_to_' || current_period AS period_change, previous_period,"
    " current_period, cur__avg_processing_time - prev__avg_processing_time"
    " AS avg_processing_time_change, CAST(deliveries_change AS BIGINT) AS deliveries_change,"
    " CAST(departments_change AS BIGINT) AS departments_change, "
    + IMPROVEMENT_SQL + " AS improvement_percentage FROM l WHERE previous_period IS NOT NULL")

PROC_GENERAL_STATS_SQL = sqltext.with_dp(f"""
SELECT CAST(count(DISTINCT period) AS BIGINT) AS total_periods,
       CAST(count(*) AS BIGINT) AS total_records,
       {sqltext.xavg('processing_time_hours')} AS avg_processing_time,
       median(processing_time_hours) AS median_processing_time,
       min(processing_time_hours) AS min_processing_time,
       max(processing_time_hours) AS max_processing_time,
       CAST(count(DISTINCT parcel_type_name) AS BIGINT) AS total_parcel_types,
       CAST(count(DISTINCT department_id) AS BIGINT) AS total_departments,
       CAST(coalesce(sum(deliveries_count), 0) AS BIGINT) AS total_deliveries,
       CAST(count(DISTINCT department_region) AS BIGINT) AS total_regions
FROM dpz
""")
