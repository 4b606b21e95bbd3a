"""Efficiency analytics over the periodic extract.

Department and transport efficiency, quartile categories, standardised
features for anomaly detection, monthly and seasonal patterns, improvement
recommendations and a digest. Unlike the period analyses, missing measures
are skipped here rather than counted as zero.

Global statistics (quartiles, means, the largest department count) are
one-row aggregates evaluated once and inlined as literals; no
window runs over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelsight.functions import sqltext
from parcelsight.functions.columns import SEASON_MONTHS, exact_avg, r2, season_of
from parcelsight.operators.common import attach_scalars, keys_present, top_k
from parcelsight.operators.quantiles import group_percentiles

DEPT_KEYS = ["department_id", "department_number", "department_city", "department_region"]
PERFORMANCE_COLUMNS = ["total_deliveries", "avg_deliveries_per_period", "std_deliveries", "avg_processing_time",
                       "std_processing_time", "avg_market_share", "active_periods", "deliveries_per_hour",
                       "consistency_score", "efficiency_score"]
TRANSPORT_KEYS = ["transport_body_type_id", "transport_type_name"]

DELIVERIES_PER_HOUR_SQL = ("CASE WHEN avg_processing_time + 0.1 <> 0 THEN "
                           "avg_deliveries_per_period / (avg_processing_time + 0.1) END")
CONSISTENCY_SQL = "CASE WHEN std_deliveries + 1 <> 0 THEN 1 / (std_deliveries + 1) END"
DEPT_EFFICIENCY_SQL = ("0.4 * deliveries_per_hour + 0.3 * consistency_score"
                       " + 0.3 * avg_market_share")
WEIGHT_EFFICIENCY_SQL = ("CASE WHEN avg_processing_time + 0.1 <> 0 THEN "
                         "avg_max_weight / (avg_processing_time + 0.1) END")
TRANSPORT_SCORE_SQL = "0.4 * weight_efficiency + 0.6 * utilization_rate"

CATEGORIES = ("Needs_Improvement", "Average", "High_Performance")

# Advice attached to each kind of recommendation.
DEPARTMENT_ADVICE = ["Review staffing against the delivery volume",
                     "Shorten parcel processing with better sorting",
                     "Balance the load with neighbouring departments"]
TRANSPORT_ADVICE = ["Review routes and load planning for this transport",
                    "Match parcel weights to the vehicle capacity"]
SEASON_ADVICE = ["Plan extra capacity before the peak season",
                 "Schedule temporary staff for the busiest months"]


def dept_performance(dp: DataFrame) -> DataFrame:
    """Per department: delivery and processing statistics over all periods and
    the efficiency score (aggregates rounded, scores not)."""
    return with_scores(dept_statistics(keys_present(dp, DEPT_KEYS), DEPT_KEYS))


def dept_statistics(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Delivery and processing statistics per department, which ``keys`` name."""
    d = F.col("deliveries_count")
    return (rows.groupBy(*keys)
            .agg(r2(F.coalesce(F.sum(d), F.lit(0)).cast("double")).alias("total_deliveries"),
                r2(F.avg(d)).alias("avg_deliveries_per_period"),
                r2(F.stddev_samp(d)).alias("std_deliveries"),
                r2(exact_avg("processing_time_hours")).alias("avg_processing_time"),
                r2(F.stddev_samp("processing_time_hours")).alias("std_processing_time"),
                r2(exact_avg("deliveries_share_percentage")).alias("avg_market_share"),
                F.count(F.lit(1)).alias("active_periods")))


def with_scores(statistics: DataFrame) -> DataFrame:
    return (keys_present(statistics, DEPT_KEYS).withColumn("deliveries_per_hour", F.expr(DELIVERIES_PER_HOUR_SQL))
            .withColumn("consistency_score", F.expr(CONSISTENCY_SQL))
            .withColumn("efficiency_score", F.expr(DEPT_EFFICIENCY_SQL)))


def dept_category(perf: DataFrame) -> DataFrame:
    """Quartile category of each department's efficiency score.

    Bins are right-closed: ≤ q25, (q25, q75], > q75. Equal quartiles leave the
    middle bin empty.
    """
    q = group_percentiles(perf, [], "efficiency_score", {"_q25": 0.25, "_q75": 0.75})
    s = F.col("efficiency_score")
    cat = (F.when(s.isNull(), F.lit(None).cast("string"))
           .when(s <= F.col("_q25"), F.lit(CATEGORIES[0]))
           .when(s <= F.col("_q75"), F.lit(CATEGORIES[1]))
           .otherwise(F.lit(CATEGORIES[2])))
    return attach_scalars(perf, q).withColumn("performance_category", cat).drop("_q25", "_q75")


def dept_standardized(perf: DataFrame) -> DataFrame:
    """z-scores (population standard deviation) of three department features,
    nulls taken as 0; a constant feature gives z = 0."""
    feats = {"avg_deliveries_per_period": "z_avg_deliveries",
             "avg_processing_time": "z_avg_processing_time",
             "avg_market_share": "z_avg_market_share"}
    base = perf.select(*DEPT_KEYS, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in feats])
    stats = base.agg(*[F.avg(c).alias(f"_m_{c}") for c in feats],
                     *[F.stddev_pop(c).alias(f"_s_{c}") for c in feats])
    z = [F.when(F.col(f"_s_{c}") != 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
         .otherwise(F.lit(0.0)).alias(name) for c, name in feats.items()]
    return attach_scalars(base, stats).select(*DEPT_KEYS, *z)


def transport_efficiency(dp: DataFrame) -> DataFrame:
    """Per transport type: deliveries, time, weight limit, departments, and the
    weight-efficiency / utilization score."""
    d = F.col("deliveries_count")
    agg = (keys_present(dp, TRANSPORT_KEYS).groupBy(*TRANSPORT_KEYS)
           .agg(r2(F.coalesce(F.sum(d), F.lit(0)).cast("double")).alias("total_deliveries"),
                r2(F.avg(d)).alias("avg_deliveries_per_period"),
                r2(exact_avg("processing_time_hours")).alias("avg_processing_time"),
                r2(exact_avg("parcel_max_weight")).alias("avg_max_weight"),
                F.count_distinct("department_id").alias("departments_using")))
    top = agg.agg(F.max("departments_using").alias("_max_departments"))
    return (attach_scalars(agg.withColumn("weight_efficiency", F.expr(WEIGHT_EFFICIENCY_SQL)), top)
            .withColumn("utilization_rate",
                        F.when(F.col("_max_departments") != 0,
                               F.col("departments_using") / F.col("_max_departments")))
            .withColumn("transport_efficiency_score", F.expr(TRANSPORT_SCORE_SQL))
            .drop("_max_departments"))


def monthly(dp: DataFrame) -> DataFrame:
    """Delivery pattern per calendar month of the period start, across years."""
    d = F.col("deliveries_count")
    return (dp.where(F.col("start_month").isNotNull()).groupBy("start_month")
            .agg(r2(F.sum(d).cast("double")).alias("total_deliveries"),
                 r2(F.avg(d)).alias("avg_deliveries"),
                 r2(F.stddev_samp(d)).alias("std_deliveries"),
                 r2(exact_avg("processing_time_hours")).alias("avg_processing_time"),
                 F.count_distinct("department_id").alias("active_departments")))


def seasonal(dp: DataFrame) -> DataFrame:
    """Deliveries, processing time and departments per season having rows."""
    months = F.create_map(*[x for name, ms in SEASON_MONTHS.items()
                            for x in (F.lit(name), F.array(*[F.lit(m) for m in ms]))])
    return (dp.withColumn("season", season_of("start_month"))
            .where(F.col("season").isNotNull()).groupBy("season")
            .agg(F.coalesce(F.sum("deliveries_count"), F.lit(0)).cast("bigint")
                 .alias("total_deliveries"),
                 exact_avg("processing_time_hours").alias("avg_processing_time"),
                 F.count_distinct("department_id").alias("active_departments"))
            .withColumn("months_included", months[F.col("season")]))


def recommendations(category: DataFrame, transports: DataFrame,
                    seasons: DataFrame) -> DataFrame:
    """Improvement recommendations: each weak department (high priority), the
    three least efficient transports and the peak season (medium)."""
    weak = (category.where(F.col("performance_category") == CATEGORIES[0])
            .select(F.lit("department_improvement").alias("type"),
                    F.col("department_id").cast("string").alias("target"),
                    F.lit("high").alias("priority"),
                    F.col("efficiency_score").alias("score"),
                    F.array(
                        F.format_string("Efficiency score %.2f is in the lowest quartile",
                                        "efficiency_score"),
                        F.format_string("Average processing time %.2f hours",
                                        "avg_processing_time"),
                        F.format_string("Delivery variability (std) %.2f",
                                        "std_deliveries")).alias("issues"),
                    F.array(*[F.lit(a) for a in DEPARTMENT_ADVICE]).alias("suggestions")))
    worst = (top_k(transports, "transport_efficiency_score", ["transport_body_type_id"], 3,
                   ascending=True)
             .select(F.lit("transport_optimization").alias("type"),
                     F.col("transport_type_name").alias("target"),
                     F.lit("medium").alias("priority"),
                     F.col("transport_efficiency_score").alias("score"),
                     F.array(F.format_string("Efficiency score %.3f is among the three lowest",
                                             "transport_efficiency_score"),
                             F.format_string("Average processing time %.2f hours",
                                             "avg_processing_time"),
                             F.format_string("Used by %d departments", "departments_using"))
                     .alias("issues"),
                     F.array(*[F.lit(a) for a in TRANSPORT_ADVICE]).alias("suggestions")))
    order = F.array_position(F.array(*[F.lit(s) for s in SEASON_MONTHS]), F.col("season"))
    peak = (top_k(seasons.withColumn("_order", order), "total_deliveries", ["_order"], 1)
            .select(F.lit("seasonal_planning").alias("type"),
                    F.col("season").alias("target"),
                    F.lit("medium").alias("priority"),
                    F.col("total_deliveries").cast("double").alias("score"),
                    F.array(F.format_string("Peak season with %d deliveries",
                                            "total_deliveries")).alias("issues"),
                    F.array(*[F.lit(a) for a in SEASON_ADVICE]).alias("suggestions")))
    return weak.unionByName(worst).unionByName(peak)


def recommendations_by_priority(recs: DataFrame) -> DataFrame:
    return recs.groupBy("priority").agg(F.count(F.lit(1)).alias("recommendations"))


def highlights(category: DataFrame, transports: DataFrame) -> DataFrame:
    """Long-form digest: best five departments, the weak-department count and
    first three, and every transport ranked by score."""
    scored = category.where(F.col("efficiency_score").isNotNull())
    best = (top_k(scored, "efficiency_score", ["department_id"], 5)
            .select(F.lit("top_department").alias("section"), "rank",
                    F.col("department_id").cast("string").alias("item"),
                    F.col("efficiency_score").alias("value")))
    weak = category.where(F.col("performance_category") == CATEGORIES[0])
    weak_count = weak.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("needs_improvement_count").alias("section"), F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("item"), "value")
    first_weak = (top_k(weak, "department_id", DEPT_KEYS[1:], 3, ascending=True)
                  .select(F.lit("needs_improvement").alias("section"), "rank",
                          F.col("department_id").cast("string").alias("item"),
                          F.col("efficiency_score").alias("value")))
    # One row per transport type (a fixed dimension), so this window is tiny.
    w = Window.orderBy(F.col("transport_efficiency_score").desc_nulls_last(),
                       "transport_body_type_id")
    ranked = transports.select(F.lit("transport_rank").alias("section"),
                               F.row_number().over(w).alias("rank"),
                               F.col("transport_type_name").alias("item"),
                               F.col("transport_efficiency_score").alias("value"))
    return (best.unionByName(weak_count).unionByName(first_weak).unionByName(ranked)
            .withColumn("rank", F.col("rank").cast("int")))


# ---------------------------------------------------------------------------
# Reference statements for the tests (DuckDB over the warehouse tables).

EFF_DEPT_PERFORMANCE_SQL = sqltext.with_dp(f"""
, agg AS (
  SELECT department_id, department_number, department_city, department_region,
         {sqltext.r2('CAST(coalesce(sum(deliveries_count), 0) AS DOUBLE)')} AS total_deliveries,
         {sqltext.r2('avg(deliveries_count)')} AS avg_deliveries_per_period,
         {sqltext.r2('stddev_samp(deliveries_count)')} AS std_deliveries,
         {sqltext.r2(sqltext.xavg('processing_time_hours'))} AS avg_processing_time,
         {sqltext.r2('stddev_samp(processing_time_hours)')} AS std_processing_time,
         {sqltext.r2(sqltext.xavg('deliveries_share_percentage'))} AS avg_market_share,
         CAST(count(*) AS BIGINT) AS active_periods
  FROM dp WHERE department_id IS NOT NULL AND department_number IS NOT NULL
    AND department_city IS NOT NULL AND department_region IS NOT NULL
  GROUP BY department_id, department_number, department_city, department_region),
s1 AS (SELECT *, {DELIVERIES_PER_HOUR_SQL} AS deliveries_per_hour,
              {CONSISTENCY_SQL} AS consistency_score FROM agg)
SELECT *, {DEPT_EFFICIENCY_SQL} AS efficiency_score FROM s1
""")

EFF_DEPT_CATEGORY_SQL = (
    "WITH p AS (" + EFF_DEPT_PERFORMANCE_SQL + "),\n"
    "q AS (SELECT quantile_cont(efficiency_score, 0.25) AS q25,"
    " quantile_cont(efficiency_score, 0.75) AS q75 FROM p)\n"
    "SELECT department_id, department_number, department_city, department_region,"
    " efficiency_score, CASE WHEN efficiency_score IS NULL THEN NULL"
    " WHEN efficiency_score <= q25 THEN 'Needs_Improvement'"
    " WHEN efficiency_score <= q75 THEN 'Average' ELSE 'High_Performance' END"
    " AS performance_category FROM p, q")

EFF_DEPT_STANDARDIZED_SQL = (
    "WITH p AS (" + EFF_DEPT_PERFORMANCE_SQL + "),\n"
    "b AS (SELECT department_id, department_number, department_city, department_region,"
    " coalesce(avg_deliveries_per_period, 0) AS a, coalesce(avg_processing_time, 0) AS t,"
    " coalesce(avg_market_share, 0) AS s FROM p),\n"
    "st AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(t) AS mt, stddev_pop(t) AS st_,"
    " avg(s) AS ms, stddev_pop(s) AS ss FROM b)\n"
    "SELECT department_id, department_number, department_city, department_region,"
    " CASE WHEN sa <> 0 THEN (a - ma) / sa ELSE 0 END AS z_avg_deliveries,"
    " CASE WHEN st_ <> 0 THEN (t - mt) / st_ ELSE 0 END AS z_avg_processing_time,"
    " CASE WHEN ss <> 0 THEN (s - ms) / ss ELSE 0 END AS z_avg_market_share FROM b, st")

EFF_TRANSPORT_SQL = sqltext.with_dp(f"""
, agg AS (
  SELECT transport_body_type_id, transport_type_name,
         {sqltext.r2('CAST(coalesce(sum(deliveries_count), 0) AS DOUBLE)')} AS total_deliveries,
         {sqltext.r2('avg(deliveries_count)')} AS avg_deliveries_per_period,
         {sqltext.r2(sqltext.xavg('processing_time_hours'))} AS avg_processing_time,
         {sqltext.r2(sqltext.xavg('parcel_max_weight'))} AS avg_max_weight,
         CAST(count(DISTINCT department_id) AS BIGINT) AS departments_using
  FROM dp WHERE transport_body_type_id IS NOT NULL AND transport_type_name IS NOT NULL
  GROUP BY transport_body_type_id, transport_type_name),
m AS (SELECT max(departments_using) AS mx FROM agg),
s1 AS (SELECT agg.*, {WEIGHT_EFFICIENCY_SQL} AS weight_efficiency,
              CASE WHEN mx <> 0 THEN departments_using / mx END AS utilization_rate
       FROM agg, m)
SELECT *, {TRANSPORT_SCORE_SQL} AS transport_efficiency_score FROM s1
""")

EFF_MONTHLY_SQL = sqltext.with_dp(f"""
SELECT start_month,
       {sqltext.r2('CAST(sum(deliveries_count) AS DOUBLE)')} AS total_deliveries,
       {sqltext.r2('avg(deliveries_count)')} AS avg_deliveries,
       {sqltext.r2('stddev_samp(deliveries_count)')} AS std_deliveries,
       {sqltext.r2(sqltext.xavg('processing_time_hours'))} AS avg_processing_time,
       CAST(count(DISTINCT department_id) AS BIGINT) AS active_departments
FROM dp WHERE start_month IS NOT NULL GROUP BY start_month
""")

_SEASON_CASE = ("CASE " + " ".join(
    f"WHEN start_month IN ({', '.join(str(m) for m in ms)}) THEN '{name}'"
    for name, ms in SEASON_MONTHS.items()) + " END")
_SEASON_MONTHS_CASE = ("CASE " + " ".join(
    f"WHEN season = '{name}' THEN [{', '.join(str(m) for m in ms)}]"
    for name, ms in SEASON_MONTHS.items()) + " END")

EFF_SEASONAL_SQL = sqltext.with_dp(f"""
, s AS (SELECT *, {_SEASON_CASE} AS season FROM dp)
SELECT season, CAST(coalesce(sum(deliveries_count), 0) AS BIGINT) AS total_deliveries,
       {sqltext.xavg('processing_time_hours')} AS avg_processing_time,
       CAST(count(DISTINCT department_id) AS BIGINT) AS active_departments,
       CAST({_SEASON_MONTHS_CASE} AS INTEGER[]) AS months_included
FROM s WHERE season IS NOT NULL GROUP BY season
""")

# Type, target, priority and score of each recommendation (issue and
# suggestion texts are free wording and are checked separately).
EFF_RECOMMENDATION_TARGETS_SQL = (
    "WITH c AS (" + EFF_DEPT_CATEGORY_SQL + "),\n"
    "t AS (" + EFF_TRANSPORT_SQL + "),\n"
    "s AS (" + EFF_SEASONAL_SQL + ")\n"
    "SELECT 'department_improvement' AS type, CAST(department_id AS VARCHAR) AS target,"
    " 'high' AS priority, efficiency_score AS score FROM c"
    " WHERE performance_category = 'Needs_Improvement'\n"
    "UNION ALL SELECT * FROM (SELECT 'transport_optimization', transport_type_name, 'medium',"
    " transport_efficiency_score FROM t ORDER BY transport_efficiency_score NULLS LAST,"
    " transport_body_type_id LIMIT 3)\n"
    "UNION ALL SELECT * FROM (SELECT 'seasonal_planning', season, 'medium',"
    " CAST(total_deliveries AS DOUBLE) FROM s ORDER BY total_deliveries DESC,"
    " list_position(['Winter', 'Spring', 'Summer', 'Autumn'], season) LIMIT 1)")

EFF_RECOMMENDATIONS_BY_PRIORITY_SQL = (
    "WITH r AS (" + EFF_RECOMMENDATION_TARGETS_SQL + ")\n"
    "SELECT priority, CAST(count(*) AS BIGINT) AS recommendations FROM r GROUP BY priority")

EFF_HIGHLIGHTS_SQL = (
    "WITH c AS (" + EFF_DEPT_CATEGORY_SQL + "),\n"
    "t AS (" + EFF_TRANSPORT_SQL + ")\n"
    "SELECT * FROM (SELECT 'top_department' AS section, CAST(row_number() OVER (ORDER BY"
    " efficiency_score DESC, department_id) AS INTEGER) AS rank,"
    " CAST(department_id AS VARCHAR) AS item, efficiency_score AS value FROM c"
    " WHERE efficiency_score IS NOT NULL QUALIFY rank <= 5)\n"
    "UNION ALL SELECT 'needs_improvement_count', 1, NULL, CAST(count(*) AS DOUBLE) FROM c"
    " WHERE performance_category = 'Needs_Improvement'\n"
    "UNION ALL SELECT * FROM (SELECT 'needs_improvement', CAST(row_number() OVER (ORDER BY"
    " department_id) AS INTEGER) AS rank, CAST(department_id AS VARCHAR), efficiency_score"
    " FROM c WHERE performance_category = 'Needs_Improvement' QUALIFY rank <= 3)\n"
    "UNION ALL SELECT 'transport_rank', CAST(row_number() OVER (ORDER BY"
    " transport_efficiency_score DESC NULLS LAST, transport_body_type_id) AS INTEGER),"
    " transport_type_name, transport_efficiency_score FROM t")
