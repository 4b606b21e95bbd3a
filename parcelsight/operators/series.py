"""Chart data: the series behind the dashboards, as small tables.

Drawing is left to the chart tool; these functions compute what it plots
from analysis result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.operators.common import attach_scalars, histogram, top_k


def courier_hist(top_couriers: DataFrame, max_bins: int = 15) -> DataFrame:
    values = top_couriers.where(F.col("avg_delivery_time") > 0).select("avg_delivery_time")
    return histogram(values, "avg_delivery_time", max_bins, "couriers", "mean_time")


def utilization_hist(most_used: DataFrame, max_bins: int = 15) -> DataFrame:
    values = most_used.where(F.col("period_utilization_score") > 0).select(
        "period_utilization_score")
    return histogram(values, "period_utilization_score", max_bins, "rows", "mean_score")


def _share(df: DataFrame, key: str) -> DataFrame:
    per = df.groupBy(key).agg(F.sum("total_deliveries").cast("bigint").alias("deliveries"))
    total = per.agg(F.sum("deliveries").alias("_total"))
    return (attach_scalars(per, total)
            .withColumn("share_percentage",
                        F.when(F.col("_total") != 0, 100 * F.col("deliveries") / F.col("_total")))
            .drop("_total"))


def dept_type_share(type_by_period: DataFrame) -> DataFrame:
    return _share(type_by_period, "department_type")


def parcel_share(parcel_by_period: DataFrame) -> DataFrame:
    return _share(parcel_by_period, "parcel_type_name")


def transport_regions(region_by_period: DataFrame, k: int = 8) -> DataFrame:
    per = region_by_period.groupBy("department_region").agg(
        F.sum("total_deliveries").cast("bigint").alias("deliveries"))
    return top_k(per, "deliveries", ["department_region"], k).select(
        F.col("rank").cast("int"), "department_region", "deliveries")


def transport_profile(usage: DataFrame, parcel_by_period: DataFrame) -> DataFrame:
    prof = usage.groupBy("transport_type_name").agg(
        F.avg("avg_processing_time").alias("mean_processing_time"),
        F.sum("departments_served").cast("bigint").alias("departments_sum"))
    weight = parcel_by_period.groupBy("transport_type_name").agg(
        F.avg("avg_parcel_weight").alias("mean_parcel_weight"))
    return prof.join(weight, "transport_type_name", "left")


def transport_changes(changes: DataFrame) -> DataFrame:
    d = F.col("deliveries_change")
    return changes.select("period_change", "deliveries_change",
                          F.when(d > 0, "up").when(d < 0, "down").otherwise("flat")
                          .alias("direction"))


def courier_regions(by_region: DataFrame, k: int = 8) -> DataFrame:
    """Rows of the ``k`` smallest region names (code-point order)."""
    return (by_region.orderBy("region_name").limit(k)
            .select("region_name", "total_deliveries", "avg_delivery_time", "unique_couriers"))


def proc_trends(trends: DataFrame, k: int = 5) -> DataFrame:
    """Trend rows of the ``k`` smallest parcel type names."""
    names = trends.select("parcel_type_name").distinct().orderBy("parcel_type_name").limit(k)
    return (trends.join(F.broadcast(names), "parcel_type_name")
            .select("parcel_type_name", "period", "avg_processing_time"))


def dept_regions(region_by_period: DataFrame) -> DataFrame:
    """Deliveries and mean processing time of each region and period, as two lines."""
    points = F.array(*(F.struct(F.lit(name).alias("series"), "department_region", "period",
                                F.col(value).cast("double").alias("y"))
                       for name, value in (("deliveries", "total_deliveries"),
                                           ("processing_time", "avg_processing_time"))))
    return region_by_period.select(F.inline(points))


def transport_periods(usage: DataFrame) -> DataFrame:
    """Deliveries and utilization score of each period over all transport types."""
    return usage.groupBy("period").agg(
        F.sum("total_deliveries").cast("bigint").alias("deliveries"),
        F.sum("period_utilization_score").alias("score"), F.count("*").alias("transports"))


def direct(tables: dict[str, DataFrame]) -> DataFrame:
    """(series, x, y) projections read straight off result tables.

    ``tables`` maps result names to their tables; each series below names the
    table, the x column and the y column it plots.
    """
    specs = [
        ("top_courier_score", "courier_top_performers", "courier_name", "efficiency_score"),
        ("top_courier_time", "courier_top_performers", "courier_name", "avg_delivery_time"),
        ("top_courier_deliveries", "courier_top_performers", "courier_name", "total_deliveries"),
        ("region_deliveries", "courier_by_region", "region_name", "total_deliveries"),
        ("region_couriers", "courier_by_region", "region_name", "unique_couriers"),
        ("period_deliveries", "dept_period_summary", "period", "total_deliveries"),
        ("period_departments", "dept_period_summary", "period", "active_departments"),
        ("period_processing_time", "dept_period_summary", "period", "avg_processing_time"),
        ("proc_period_avg", "proc_period_comparison", "period", "avg_processing_time"),
        ("proc_period_median", "proc_period_comparison", "period", "median_processing_time"),
        ("proc_period_max", "proc_period_comparison", "period", "max_processing_time"),
        ("proc_change", "proc_period_changes", "period_change", "avg_processing_time_change"),
        ("dept_change", "dept_period_comparison", "period_change", "deliveries_change"),
        ("transport_deliveries_trend", "transport_trends", "period", "total_deliveries"),
        ("transport_time_trend", "transport_trends", "period", "avg_processing_time"),
        ("transport_efficiency_ratio", "transport_efficiency", "period", "efficiency_ratio"),
        ("transport_change", "transport_changes", "period_change", "deliveries_change"),
        ("newest_busiest_departments", "dept_top_busy", "department_number",
         "period_workload_score"),
        ("newest_most_used_transports", "transport_most_used", "transport_type_name",
         "period_utilization_score"),
        ("newest_efficient_departments", "proc_efficient_depts", "department_number",
         "efficiency_ratio"),
    ]
    newest_only = {"dept_top_busy", "transport_most_used", "proc_efficient_depts"}
    group_of = {"transport_trends": "transport_type_name",
                "transport_efficiency": "transport_type_name"}
    parts = []
    # One pass per result table emits all of its series at once.
    for table in dict.fromkeys(t for _, t, _, _ in specs):
        df = tables[table]
        if table in newest_only:
            newest = df.agg(F.max("period").alias("_newest"))
            df = df.join(F.broadcast(newest), F.col("period") == F.col("_newest"))
        group = F.col(group_of[table]) if table in group_of else F.lit(None).cast("string")
        points = [F.struct(F.lit(series).alias("series"), group.alias("group"),
                           F.col(x).cast("string").alias("x"),
                           F.col(y).cast("double").alias("y"))
                  for series, t, x, y in specs if t == table]
        parts.append(df.select(F.inline(F.array(*points))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference statements for the tests (DuckDB over the warehouse tables).

def _hist_sql(source: str, value: str, count_col: str, mean_col: str, max_bins: int = 15) -> str:
    return (f"v AS (SELECT {value} AS x FROM ({source}) WHERE {value} > 0),\n"
            f"st AS (SELECT count(x) AS n, min(x) AS lo, max(x) AS hi, avg(x) AS mean_v,"
            f" least({max_bins}, count(x)) AS b FROM v HAVING count(x) >= 2),\n"
            "w AS (SELECT n, b, mean_v, hi = lo AS same, CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS lo,"
            " CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END / b AS wd FROM st),\n"
            "bins AS (SELECT unnest(range(1, CAST(b AS BIGINT) + 1)) AS bin, lo, wd, b, mean_v"
            " FROM w),\n"
            "c AS (SELECT CASE WHEN same THEN b // 2 + 1 ELSE least(CAST(floor((x - lo) / wd) AS BIGINT)"
            " + 1, b) END AS bin, count(*) AS k FROM v, w GROUP BY 1)\n"
            f"SELECT CAST(bins.bin AS INTEGER) AS bin, lo + (bins.bin - 1) * wd AS lower,"
            f" lo + bins.bin * wd AS upper, CAST(coalesce(c.k, 0) AS BIGINT) AS {count_col},"
            f" mean_v AS {mean_col} FROM bins LEFT JOIN c USING (bin)")


def _build_sql():
    from parcelsight.operators import courier, department, processing, transport
    hist_c = "WITH " + _hist_sql(courier.COURIER_TOP_PERFORMERS_SQL, "avg_delivery_time",
                                 "couriers", "mean_time")
    hist_u = "WITH " + _hist_sql(transport.TRANSPORT_MOST_USED_SQL, "period_utilization_score",
                                 "rows", "mean_score")

    def share(source: str, key: str) -> str:
        return (f"WITH p AS (SELECT {key}, CAST(sum(total_deliveries) AS BIGINT) AS deliveries"
                f" FROM ({source}) GROUP BY {key}), t AS (SELECT sum(deliveries) AS tot FROM p)\n"
                f"SELECT {key}, deliveries, CASE WHEN tot <> 0 THEN 100 * deliveries / tot END"
                " AS share_percentage FROM p, t")

    regions = ("WITH p AS (SELECT department_region, CAST(sum(total_deliveries) AS BIGINT) AS"
               f" deliveries FROM ({transport.TRANSPORT_REGION_BY_PERIOD_SQL})"
               " GROUP BY department_region)\n"
               "SELECT CAST(row_number() OVER (ORDER BY deliveries DESC, department_region)"
               " AS INTEGER) AS rank, department_region, deliveries FROM p QUALIFY rank <= 8")
    profile = ("WITH u AS (" + transport.TRANSPORT_PERIOD_USAGE_SQL + "),\n"
               "pp AS (" + transport.TRANSPORT_PARCEL_BY_PERIOD_SQL + "),\n"
               "a AS (SELECT transport_type_name, avg(avg_processing_time) AS"
               " mean_processing_time, CAST(sum(departments_served) AS BIGINT) AS"
               " departments_sum FROM u GROUP BY transport_type_name),\n"
               "b AS (SELECT transport_type_name, avg(avg_parcel_weight) AS mean_parcel_weight"
               " FROM pp GROUP BY transport_type_name)\n"
               "SELECT a.*, b.mean_parcel_weight FROM a LEFT JOIN b USING (transport_type_name)")
    changes = ("SELECT period_change, deliveries_change, CASE WHEN deliveries_change > 0 THEN"
               " 'up' WHEN deliveries_change < 0 THEN 'down' ELSE 'flat' END AS direction FROM ("
               + transport.TRANSPORT_CHANGES_SQL + ")")
    c_regions = ("SELECT region_name, total_deliveries, avg_delivery_time, unique_couriers FROM ("
                 + courier.COURIER_BY_REGION_SQL + ") ORDER BY region_name COLLATE \"binary\""
                 " LIMIT 8")
    p_trends = ("WITH t AS (" + processing.PROC_TRENDS_SQL + "),\n"
                "n AS (SELECT DISTINCT parcel_type_name FROM t ORDER BY parcel_type_name LIMIT 5)\n"
                "SELECT parcel_type_name, period, avg_processing_time FROM t"
                " WHERE parcel_type_name IN (SELECT parcel_type_name FROM n)")
    dept_regions = " UNION ALL ".join(
        f"SELECT '{name}' AS series, department_region, period, CAST({value} AS DOUBLE) AS y"
        f" FROM ({department.DEPT_REGION_BY_PERIOD_SQL})"
        for name, value in (("deliveries", "total_deliveries"), ("processing_time", "avg_processing_time")))
    periods = ("SELECT period, CAST(sum(total_deliveries) AS BIGINT) AS deliveries,"
               " sum(period_utilization_score) AS score, count(*) AS transports"
               f" FROM ({transport.TRANSPORT_PERIOD_USAGE_SQL}) GROUP BY period")
    return (hist_c, hist_u, share(department.DEPT_TYPE_BY_PERIOD_SQL, "department_type"),
            share(transport.TRANSPORT_PARCEL_BY_PERIOD_SQL, "parcel_type_name"), regions,
            profile, changes, c_regions, p_trends, dept_regions, periods)


(SERIES_COURIER_HIST_SQL, SERIES_UTILIZATION_HIST_SQL, SERIES_DEPT_TYPE_SHARE_SQL,
 SERIES_PARCEL_SHARE_SQL, SERIES_TRANSPORT_REGIONS_SQL, SERIES_TRANSPORT_PROFILE_SQL,
 SERIES_TRANSPORT_CHANGES_SQL, SERIES_COURIER_REGIONS_SQL, SERIES_PROC_TRENDS_SQL,
 SERIES_DEPT_REGIONS_SQL, SERIES_TRANSPORT_PERIODS_SQL) = _build_sql()
