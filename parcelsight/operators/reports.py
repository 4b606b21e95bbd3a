"""Tables behind the executive, detailed, performance and comparison reports.

Each function takes analysis result tables (computed in the same job or read
back from the store) and returns a small table; text layout is left to the
reader of these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.operators.common import attach_scalars, top_k

# Standing recommendations of the executive summary, in reporting order.
STANDING_RECOMMENDATIONS = ["realtime_monitoring", "courier_motivation",
                            "balance_department_load", "improve_routes", "automate_sorting"]


def _unpivot(df: DataFrame, section: str) -> DataFrame:
    """One row per column of a one-row table: (section, metric, value as double)."""
    pairs = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
             for c in df.columns]
    return df.select(F.lit(section).alias("section"), F.inline(F.array(*pairs)))


def executive_kpis(courier_stats: DataFrame, dept_stats: DataFrame, proc_stats: DataFrame,
                   transport_stats: DataFrame) -> DataFrame:
    return (_unpivot(courier_stats, "courier")
            .unionByName(_unpivot(dept_stats, "department"))
            .unionByName(_unpivot(proc_stats, "processing_time"))
            .unionByName(_unpivot(transport_stats, "transport")))


def executive_top(top_couriers: DataFrame, most_used: DataFrame) -> DataFrame:
    """Three best couriers; three most used transports of the newest period."""
    couriers = (top_couriers.where(F.col("rank") <= 3)
                .select(F.lit("top_courier").alias("section"), F.col("rank").cast("int"),
                        F.col("courier_id").cast("string").alias("item"),
                        F.col("efficiency_score").alias("value"),
                        F.col("total_deliveries").cast("bigint").alias("deliveries")))
    newest = most_used.agg(F.max("period").alias("_newest"))
    latest = (most_used.join(F.broadcast(newest), F.col("period") == F.col("_newest"))
              .groupBy("transport_type_name")
              .agg(F.sum("total_deliveries").alias("deliveries")))
    transports = (top_k(latest, "deliveries", ["transport_type_name"], 3)
                  .select(F.lit("top_transport").alias("section"), F.col("rank").cast("int"),
                          F.col("transport_type_name").alias("item"),
                          F.col("deliveries").cast("double").alias("value"),
                          F.col("deliveries").cast("bigint").alias("deliveries")))
    return couriers.unionByName(transports)


def alerts(proc_stats: DataFrame, top_couriers: DataFrame) -> DataFrame:
    """Threshold rules on stored results plus the standing recommendations."""
    spread = top_couriers.agg((F.max("efficiency_score") - F.min("efficiency_score"))
                              .alias("spread"))
    facts = attach_scalars(proc_stats.select(F.col("avg_processing_time").alias("a"),
                                             F.col("max_processing_time").alias("m")), spread)
    rules = [
        ("critical_max_processing", "problem", F.col("m"), F.col("m") > 3 * F.col("a")),
        ("avg_processing_over_day", "problem", F.col("a"), F.col("a") > 24),
        ("optimise_processing", "recommendation", F.col("a"), F.col("a") > 12),
        ("investigate_long_processing", "recommendation", F.col("m"), F.col("m") > 72),
        ("train_weak_couriers", "recommendation", F.col("spread"), F.col("spread") > 50),
    ]
    fired = facts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("alert"), F.lit(kind).alias("kind"),
                 value.cast("double").alias("value"), F.coalesce(cond, F.lit(False)).alias("on"))
        for name, kind, value, cond in rules]))).where("on").drop("on")
    standing = facts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("alert"), F.lit("recommendation").alias("kind"),
                 F.lit(None).cast("double").alias("value"))
        for name in STANDING_RECOMMENDATIONS])))
    return fired.unionByName(standing)


def courier_regions(by_region: DataFrame, k: int = 10) -> DataFrame:
    return top_k(by_region, "total_deliveries", ["region_name"], k).select(
        F.col("rank").cast("int"), "region_name", "total_deliveries", "avg_delivery_time",
        "unique_couriers")


def detailed_periods(summary: DataFrame, top_busy: DataFrame, changes: DataFrame) -> DataFrame:
    """Long form (section, period, rank, item, value) of the period report."""
    items = ["total_deliveries", "active_departments", "avg_processing_time"]
    periods = summary.select(F.lit("period").alias("section"), "period", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("rank"), F.lit(c).alias("item"),
                 F.col(c).cast("double").alias("value")) for i, c in enumerate(items)])))
    busiest = top_busy.select(F.lit("busiest").alias("section"), "period",
                              F.col("rank").cast("int").alias("rank"),
                              F.col("department_number").alias("item"),
                              F.col("period_workload_score").cast("double").alias("value"))
    change_items = ["avg_processing_time_change", "improvement_percentage"]
    change = changes.select(F.lit("change").alias("section"),
                            F.col("period_change").alias("period"), F.inline(F.array(*[
                                F.struct(F.lit(i + 1).alias("rank"), F.lit(c).alias("item"),
                                         F.col(c).cast("double").alias("value"))
                                for i, c in enumerate(change_items)])))
    return (periods.unionByName(busiest).unionByName(change)
            .withColumn("rank", F.col("rank").cast("int")))


def transport_usage(usage: DataFrame, k: int = 10) -> DataFrame:
    totals = usage.groupBy("transport_type_name").agg(
        F.sum("total_deliveries").cast("bigint").alias("total_deliveries"))
    return top_k(totals, "total_deliveries", ["transport_type_name"], k).select(
        F.col("rank").cast("int"), "transport_type_name", "total_deliveries")


def transport_efficiency(eff: DataFrame, k: int = 10) -> DataFrame:
    means = eff.groupBy("transport_type_name").agg(
        F.avg("efficiency_ratio").alias("mean_efficiency_ratio"))
    return top_k(means, "mean_efficiency_ratio", ["transport_type_name"], k).select(
        F.col("rank").cast("int"), "transport_type_name", "mean_efficiency_ratio")


def performance(courier_stats: DataFrame, dept_stats: DataFrame, transport_stats: DataFrame,
                dept_trends: DataFrame) -> DataFrame:
    c = courier_stats.select(
        F.when(F.col("total_couriers") > 0,
               F.col("total_deliveries") / F.col("total_couriers")).alias("deliveries_per_courier"),
        "avg_delivery_time")
    d = dept_stats.select(
        F.when(F.col("total_departments") > 0,
               F.col("total_deliveries") / F.col("total_departments"))
        .alias("deliveries_per_department"), "avg_processing_time")
    t = transport_stats.select(F.col("total_transport_types").alias("transport_types"),
                               F.col("total_deliveries").alias("transport_deliveries"))
    m = dept_trends.agg(F.avg("total_deliveries").alias("mean_department_period_deliveries"))
    # Four one-row tables side by side.
    return attach_scalars(attach_scalars(attach_scalars(c, d), t), m)


def comparison(summary: DataFrame, proc_comparison: DataFrame) -> DataFrame:
    return summary.select(
        "period", F.col("total_deliveries").alias("dept_deliveries"), "active_departments",
        F.col("avg_processing_time").alias("dept_avg_processing_time")).join(
        proc_comparison.select(
            "period", F.col("total_deliveries").alias("proc_deliveries"),
            F.col("departments").alias("proc_departments"),
            F.col("avg_processing_time").alias("proc_avg_processing_time"),
            "median_processing_time"), "period")


def trend_mean(dept_trends: DataFrame) -> DataFrame:
    """Mean deliveries per (department, period) row."""
    return dept_trends.agg(F.avg("total_deliveries").alias("mean_deliveries"))


# ---------------------------------------------------------------------------
# Reference statements for the tests (DuckDB over the warehouse tables).

def _cte(**parts: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in parts.items()) + "\n"


def _unpivot_sql(table: str, section: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{section}' AS section, '{c}' AS metric, CAST({c} AS DOUBLE) AS value FROM {table}"
        for c in columns)


def _build_sql():
    from parcelsight.operators import courier, department, processing, transport
    kpis = (_cte(c=courier.COURIER_GENERAL_STATS_SQL, d=department.DEPT_GENERAL_STATS_SQL,
                 p=processing.PROC_GENERAL_STATS_SQL, t=transport.TRANSPORT_GENERAL_STATS_SQL)
            + " UNION ALL ".join([
                _unpivot_sql("c", "courier", ["total_couriers", "total_deliveries",
                                              "avg_delivery_time", "total_regions",
                                              "total_cities", "avg_improvement"]),
                _unpivot_sql("d", "department", [
                    "total_periods", "total_departments", "total_records", "total_deliveries",
                    "avg_processing_time", "total_regions", "total_cities", "parcel_types",
                    "transport_types", "department_types", "avg_period_duration"]),
                _unpivot_sql("p", "processing_time", [
                    "total_periods", "total_records", "avg_processing_time",
                    "median_processing_time", "min_processing_time", "max_processing_time",
                    "total_parcel_types", "total_departments", "total_deliveries",
                    "total_regions"]),
                _unpivot_sql("t", "transport", [
                    "total_periods", "total_transport_types", "total_records", "total_deliveries",
                    "avg_processing_time", "departments_using_transport",
                    "parcel_types_transported", "regions_served", "avg_share_percentage"])]))
    top = (_cte(tc=courier.COURIER_TOP_PERFORMERS_SQL, mu=transport.TRANSPORT_MOST_USED_SQL)
           + "SELECT 'top_courier' AS section, rank, CAST(courier_id AS VARCHAR) AS item,"
             " efficiency_score AS value, total_deliveries AS deliveries FROM tc WHERE rank <= 3\n"
             "UNION ALL SELECT 'top_transport', CAST(row_number() OVER (ORDER BY d DESC,"
             " transport_type_name) AS INTEGER) AS r, transport_type_name, CAST(d AS DOUBLE),"
             " CAST(d AS BIGINT) FROM (SELECT transport_type_name, sum(total_deliveries) AS d"
             " FROM mu WHERE period = (SELECT max(period) FROM mu) GROUP BY transport_type_name)"
             " QUALIFY r <= 3")
    alerts = (_cte(p=processing.PROC_GENERAL_STATS_SQL, tc=courier.COURIER_TOP_PERFORMERS_SQL)
              + ", f AS (SELECT avg_processing_time AS a, max_processing_time AS m,"
                " (SELECT max(efficiency_score) - min(efficiency_score) FROM tc) AS spread FROM p)\n"
                "SELECT alert, kind, value FROM (\n"
                " SELECT 'critical_max_processing' AS alert, 'problem' AS kind,"
                " CAST(m AS DOUBLE) AS value, m > 3 * a AS fire FROM f\n"
                " UNION ALL SELECT 'avg_processing_over_day', 'problem', a, a > 24 FROM f\n"
                " UNION ALL SELECT 'optimise_processing', 'recommendation', a, a > 12 FROM f\n"
                " UNION ALL SELECT 'investigate_long_processing', 'recommendation', m, m > 72 FROM f\n"
                " UNION ALL SELECT 'train_weak_couriers', 'recommendation', spread, spread > 50"
                " FROM f) WHERE coalesce(fire, false)\n"
              + "".join(f"UNION ALL SELECT '{n}', 'recommendation', CAST(NULL AS DOUBLE)\n"
                        for n in STANDING_RECOMMENDATIONS))
    regions = (_cte(r=courier.COURIER_BY_REGION_SQL)
               + "SELECT CAST(row_number() OVER (ORDER BY total_deliveries DESC, region_name)"
                 " AS INTEGER) AS rank, region_name, total_deliveries, avg_delivery_time,"
                 " unique_couriers FROM r QUALIFY rank <= 10")
    periods = (_cte(s=department.DEPT_PERIOD_SUMMARY_SQL, b=department.DEPT_TOP_BUSY_SQL,
                    c=processing.PROC_PERIOD_CHANGES_SQL)
               + "SELECT 'period' AS section, period, 1 AS rank, 'total_deliveries' AS item,"
                 " CAST(total_deliveries AS DOUBLE) AS value FROM s\n"
                 "UNION ALL SELECT 'period', period, 2, 'active_departments',"
                 " CAST(active_departments AS DOUBLE) FROM s\n"
                 "UNION ALL SELECT 'period', period, 3, 'avg_processing_time',"
                 " avg_processing_time FROM s\n"
                 "UNION ALL SELECT 'busiest', period, rank, department_number,"
                 " period_workload_score FROM b\n"
                 "UNION ALL SELECT 'change', period_change, 1, 'avg_processing_time_change',"
                 " avg_processing_time_change FROM c\n"
                 "UNION ALL SELECT 'change', period_change, 2, 'improvement_percentage',"
                 " improvement_percentage FROM c")
    usage = (_cte(u=transport.TRANSPORT_PERIOD_USAGE_SQL)
             + "SELECT CAST(row_number() OVER (ORDER BY d DESC, transport_type_name) AS INTEGER)"
               " AS rank, transport_type_name, CAST(d AS BIGINT) AS total_deliveries FROM"
               " (SELECT transport_type_name, sum(total_deliveries) AS d FROM u"
               " GROUP BY transport_type_name) QUALIFY rank <= 10")
    eff = (_cte(e=transport.TRANSPORT_EFFICIENCY_SQL)
           + "SELECT CAST(row_number() OVER (ORDER BY m DESC, transport_type_name) AS INTEGER)"
             " AS rank, transport_type_name, m AS mean_efficiency_ratio FROM"
             " (SELECT transport_type_name, avg(efficiency_ratio) AS m FROM e"
             " GROUP BY transport_type_name) QUALIFY rank <= 10")
    perf = (_cte(c=courier.COURIER_GENERAL_STATS_SQL, d=department.DEPT_GENERAL_STATS_SQL,
                 t=transport.TRANSPORT_GENERAL_STATS_SQL, tr=department.DEPT_TRENDS_SQL)
            + "SELECT CASE WHEN c.total_couriers > 0 THEN c.total_deliveries / c.total_couriers"
              " END AS deliveries_per_courier, c.avg_delivery_time,"
              " CASE WHEN d.total_departments > 0 THEN d.total_deliveries / d.total_departments"
              " END AS deliveries_per_department, d.avg_processing_time,"
              " t.total_transport_types AS transport_types,"
              " t.total_deliveries AS transport_deliveries,"
              " (SELECT avg(total_deliveries) FROM tr) AS mean_department_period_deliveries"
              " FROM c, d, t")
    comp = (_cte(s=department.DEPT_PERIOD_SUMMARY_SQL, p=processing.PROC_PERIOD_COMPARISON_SQL)
            + "SELECT s.period, s.total_deliveries AS dept_deliveries, s.active_departments,"
              " s.avg_processing_time AS dept_avg_processing_time,"
              " p.total_deliveries AS proc_deliveries, p.departments AS proc_departments,"
              " p.avg_processing_time AS proc_avg_processing_time, p.median_processing_time"
              " FROM s JOIN p USING (period)")
    return kpis, top, alerts, regions, periods, usage, eff, perf, comp


(REPORT_EXECUTIVE_KPIS_SQL, REPORT_EXECUTIVE_TOP_SQL, REPORT_ALERTS_SQL,
 REPORT_COURIER_REGIONS_SQL, REPORT_DETAILED_PERIODS_SQL, REPORT_TRANSPORT_USAGE_SQL,
 REPORT_TRANSPORT_EFFICIENCY_SQL, REPORT_PERFORMANCE_SQL, REPORT_COMPARISON_SQL) = _build_sql()



def _trend_mean_sql() -> str:
    from parcelsight.operators import department
    return ("SELECT avg(total_deliveries) AS mean_deliveries FROM ("
            + department.DEPT_TRENDS_SQL + ")")


REPORT_TREND_MEAN_SQL = _trend_mean_sql()
