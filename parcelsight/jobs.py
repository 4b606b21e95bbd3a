"""Ready-to-run jobs: each takes a Spark session and the folder of a
warehouse (one Parquet file per table) and returns a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in :mod:`parcelsight.operators` and take DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelsight.operators import (courier, department, efficiency, forecast, incremental,
                                  isolation, periodic, planning, processing, rebalancing, reports, routes, series,
                                  transport)
from parcelsight.plans import forecasting, runs, upkeep
from parcelsight.sources import csv_extract, extracts
from parcelsight.sources.store import Store, new_stamp, stored_copy
from parcelsight.sources.warehouse import Warehouse


def _cd(spark: SparkSession, root: str) -> DataFrame:
    return extracts.courier_delivery(Warehouse(spark, root))


def _cd_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Courier rows with the parcel size already a number (parsed per parcel)."""
    return extracts.courier_delivery(Warehouse(spark, root), size_as_number=True)


def _dp(spark: SparkSession, root: str) -> DataFrame:
    return extracts.delivery_periodic(Warehouse(spark, root))


def _dpz(spark: SparkSession, root: str) -> DataFrame:
    return periodic.prepare(_dp(spark, root))


def _dpz_totals(spark: SparkSession, root: str) -> DataFrame:
    """Prepared periodic rows, summed up before they meet their departments."""
    return periodic.prepare_totals(extracts.periodic_totals(Warehouse(spark, root)))


# --- courier performance ----------------------------------------------------

def courier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-courier delivery statistics and efficiency score."""
    return courier.courier_performance(_cd_numeric(spark, root))


def courier_top_performers(spark: SparkSession, root: str) -> DataFrame:
    """The ten couriers with the highest efficiency score."""
    return courier.top_performers(courier_performance(spark, root))


def courier_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, mean time and distinct couriers per region."""
    return courier.by_region(_cd(spark, root))


def courier_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, mean time and distinct couriers per city and region."""
    return courier.by_city(_cd(spark, root))


def courier_general_stats(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers of the courier data."""
    return courier.general_stats(_cd_numeric(spark, root))


def courier_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles 25, 50, 75, 90, 95 of delivery time."""
    return courier.time_percentiles(_cd(spark, root))


def approx_courier_region_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct couriers and median time per region."""
    return courier.approx_region_stats(_cd(spark, root))


def courier_region_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delivery volume and mean time per region."""
    return courier.region_month(_cd(spark, root))


# --- periodic rows -------------------------------------------------------------

def extract_courier_delivery_rows(spark: SparkSession, root: str) -> DataFrame:
    """The 16-column courier extract, not yet stored."""
    return _cd(spark, root)


def extract_delivery_periodic_rows(spark: SparkSession, root: str) -> DataFrame:
    """The 25-column periodic extract, not yet stored."""
    return _dp(spark, root)


def periodic_prepared(spark: SparkSession, root: str) -> DataFrame:
    """Periodic rows with period key, inclusive length, zero-filled measures."""
    return periodic.prepared_view(_dpz(spark, root))


# --- department workload ---------------------------------------------------------

def dept_period_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per department and period: deliveries, time, share, parcel types, per-day rate, workload score."""
    return department.period_workload(_dpz_totals(spark, root))


def dept_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per department, its deliveries, processing time and share in each period."""
    return department.trends(_dpz_totals(spark, root))


def dept_period_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per period: deliveries, mean processing time, active departments, parcel and transport types."""
    return department.period_summary(_dpz_totals(spark, root))


def dept_top_busy(spark: SparkSession, root: str) -> DataFrame:
    """The five departments with the highest workload score in each period."""
    return department.top_busy(dept_period_workload(spark, root))


def dept_type_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per period and department type: deliveries, mean processing time, departments."""
    return department.type_by_period(_dpz_totals(spark, root))


def dept_region_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per period and region: deliveries, mean processing time, departments, parcel types."""
    return department.region_by_period(_dpz_totals(spark, root))


def dept_period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Change of deliveries, processing time and departments between consecutive periods."""
    return department.period_comparison(dept_period_summary(spark, root))


def dept_city_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per period, city and region: deliveries, mean processing time, departments."""
    return department.city_by_period(_dpz_totals(spark, root))


def dept_general_stats(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers of the periodic data (one row)."""
    return department.general_stats(_dpz_totals(spark, root))


# --- processing time ----------------------------------------------------------------

def proc_period_parcel(spark: SparkSession, root: str) -> DataFrame:
    """Processing-time statistics and complexity score per period and parcel type."""
    return processing.period_parcel(_dpz(spark, root))


def proc_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per parcel type, its mean processing time, deliveries and departments per period."""
    return processing.trends(_dpz_totals(spark, root))


def proc_period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per period: processing-time statistics, deliveries, parcel types, departments."""
    return processing.period_comparison(_dpz(spark, root))


def proc_complex_parcels(spark: SparkSession, root: str) -> DataFrame:
    """The five most complex parcel types in each period."""
    return processing.complex_parcels(proc_period_parcel(spark, root))


def proc_dept_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Per period and department: mean processing time, deliveries, efficiency ratio."""
    return processing.dept_efficiency(_dpz_totals(spark, root))


def proc_efficient_depts(spark: SparkSession, root: str) -> DataFrame:
    """The five most efficient departments in each period."""
    return processing.efficient_depts(proc_dept_efficiency(spark, root))


def proc_region_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per period and region: processing-time mean, median, spread and counts."""
    return processing.region_by_period(_dpz(spark, root))


def proc_period_changes(spark: SparkSession, root: str) -> DataFrame:
    """Processing-time changes between consecutive periods, with improvement percentage."""
    return processing.period_changes(proc_period_comparison(spark, root))


def proc_general_stats(spark: SparkSession, root: str) -> DataFrame:
    """Headline processing-time numbers (one row)."""
    return processing.general_stats(_dpz(spark, root))


# --- transport use -------------------------------------------------------------------

def transport_period_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per period and transport type: deliveries, time, share, departments, utilization."""
    return transport.period_usage(_dpz_totals(spark, root))


def transport_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per transport type, its deliveries, time, share and departments per period."""
    return transport.trends(_dpz_totals(spark, root))


def transport_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Per period and transport type: deliveries, time, share, efficiency ratio."""
    return transport.efficiency(_dpz_totals(spark, root))


def transport_efficient_by_period(spark: SparkSession, root: str) -> DataFrame:
    """The three most efficient transport types in each period."""
    return transport.efficient_by_period(transport_efficiency(spark, root))


def transport_parcel_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per period, transport and parcel type: deliveries, time, parcel limits, departments."""
    return transport.parcel_by_period(_dpz_totals(spark, root))


def transport_region_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per period, transport and region: deliveries, time, departments, parcel types."""
    return transport.region_by_period(_dpz_totals(spark, root))


def transport_dept_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per period and department: transport types used, deliveries, time, parcel types."""
    return transport.dept_by_period(_dpz_totals(spark, root))


def transport_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of deliveries, time, transport types and departments between periods."""
    return transport.changes(_dpz_totals(spark, root))


def transport_most_used(spark: SparkSession, root: str) -> DataFrame:
    """The five most used transport types in each period."""
    return transport.most_used(transport_period_usage(spark, root))


def transport_general_stats(spark: SparkSession, root: str) -> DataFrame:
    """Headline transport numbers (one row)."""
    return transport.general_stats(_dpz_totals(spark, root))


# --- efficiency analytics ------------------------------------------------------------

def _eff_perf(spark: SparkSession, root: str) -> DataFrame:
    """Department statistics are taken before the rows meet their departments."""
    wh = Warehouse(spark, root)
    statistics = efficiency.dept_statistics(extracts.periodic_without_departments(wh), ["department_id"])
    perf = efficiency.with_scores(extracts.with_departments(wh, statistics))
    return perf.select(*efficiency.DEPT_KEYS, *[c for c in perf.columns if c in efficiency.PERFORMANCE_COLUMNS])


def _eff_perf_stored(spark: SparkSession, root: str) -> DataFrame:
    """The same, computed once for steps that go over it several times."""
    return stored_copy(_eff_perf(spark, root), "department-performance")


def eff_dept_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per department: statistics over all periods and efficiency score."""
    return _eff_perf(spark, root)


def _eff_category_full(spark: SparkSession, root: str) -> DataFrame:
    return efficiency.dept_category(_eff_perf_stored(spark, root))


def eff_dept_category(spark: SparkSession, root: str) -> DataFrame:
    """Performance category of each department by efficiency quartiles."""
    return _eff_category_full(spark, root).select(*efficiency.DEPT_KEYS, "efficiency_score",
                                                  "performance_category")


def eff_dept_standardized(spark: SparkSession, root: str) -> DataFrame:
    """Standardised department features for anomaly detection."""
    return efficiency.dept_standardized(_eff_perf_stored(spark, root))


def eff_dept_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest anomaly flags over the standardised department features."""
    z = eff_dept_standardized(spark, root)
    return isolation.isolation_forest(
        z, efficiency.DEPT_KEYS, ["z_avg_deliveries", "z_avg_processing_time",
                                  "z_avg_market_share"])


def eff_transport(spark: SparkSession, root: str) -> DataFrame:
    """Per transport type: deliveries, time, weight limit, utilization, score."""
    return efficiency.transport_efficiency(_dp(spark, root))


def eff_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Delivery pattern per calendar month of the period start."""
    return efficiency.monthly(_dp(spark, root))


def eff_seasonal(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, processing time and departments per season."""
    return efficiency.seasonal(_dp(spark, root))


def eff_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Improvement recommendations for weak departments, transports, peak season."""
    dp = _dp(spark, root)
    return efficiency.recommendations(
        _eff_category_full(spark, root),
        efficiency.transport_efficiency(dp), efficiency.seasonal(dp))


def eff_recommendations_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Number of recommendations per priority."""
    return efficiency.recommendations_by_priority(eff_recommendations(spark, root))


def eff_highlights(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency digest in long form."""
    dp = _dp(spark, root)
    return efficiency.highlights(_eff_category_full(spark, root),
                                 efficiency.transport_efficiency(dp))


# --- forecast ------------------------------------------------------------------------

def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature table of the delivery forecast, one row per periodic row."""
    return forecasting.feature_rows(spark, root).select(*forecast.FEATURE_COLUMNS)


def forecast_prepared(spark: SparkSession, root: str) -> DataFrame:
    """Training rows: target present, 19 features with nulls as feature means."""
    return forecast.prepared(forecasting.feature_rows(spark, root))


def forecast_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 80/20 train/test assignment of the training rows."""
    return forecasting.split_rows(spark, root).select("delivery_id", "is_test")


def forecast_training_run(spark: SparkSession, root: str) -> DataFrame:
    """Train, evaluate and save the forecast model; one row of metrics."""
    return forecasting.train(spark, root)[1]


def forecast_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each forecast feature in the saved (or new) model."""
    return forecasting.feature_importance(spark, root)


def forecast_template(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Next-month template per (department, parcel type, transport)."""
    return forecasting.template(spark, root, as_of or dt.date.today()).select(
        *forecast.TEMPLATE_COLUMNS)


def forecast_next_month(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Predicted deliveries next month per (department, parcel type, transport)."""
    return forecasting.predictions(spark, root, as_of or dt.date.today())


def forecast_rollups(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Forecast totals by region and parcel type, summary and top rows."""
    return forecast.rollups(forecast_next_month(spark, root, as_of))


def forecast_department(spark: SparkSession, root: str, department_id: int | None = None,
                        as_of: dt.date | None = None) -> DataFrame:
    """Forecast rows of one department, or the overall summary."""
    pred = forecast_next_month(spark, root, as_of)
    return forecast.department_forecast(pred, forecast.rollups(pred), department_id)


def forecast_baseline_by_region(spark: SparkSession, root: str,
                                as_of: dt.date | None = None) -> DataFrame:
    """Deterministic baseline forecast (department mean) per region."""
    return forecast.baseline_by_region(
        forecasting.template(spark, root, as_of or dt.date.today()))


def forecast_next_month_run(spark: SparkSession, root: str,
                            as_of: dt.date | None = None) -> DataFrame:
    """Forecast job: load or train the model, predict, store, summarise."""
    return forecasting.next_month_run(spark, root, as_of or dt.date.today())


# --- reports and chart data ----------------------------------------------------------

def report_executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers of the four analyses in one long table."""
    return reports.executive_kpis(courier_general_stats(spark, root),
                                  dept_general_stats(spark, root),
                                  proc_general_stats(spark, root),
                                  transport_general_stats(spark, root))


def report_executive_top(spark: SparkSession, root: str) -> DataFrame:
    """Three best couriers and three most used transports of the newest period."""
    return reports.executive_top(courier_top_performers(spark, root),
                                 transport_most_used(spark, root))


def report_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Threshold alerts and standing recommendations."""
    return reports.alerts(proc_general_stats(spark, root), courier_top_performers(spark, root))


def report_courier_regions(spark: SparkSession, root: str) -> DataFrame:
    """Ten regions with the most courier deliveries."""
    return reports.courier_regions(courier_by_region(spark, root))


def report_detailed_periods(spark: SparkSession, root: str) -> DataFrame:
    """Period lines, busiest departments and change lines, long form."""
    return reports.detailed_periods(dept_period_summary(spark, root), dept_top_busy(spark, root),
                                    proc_period_changes(spark, root))


def report_transport_usage(spark: SparkSession, root: str) -> DataFrame:
    """Transport types by deliveries over all periods, top ten."""
    return reports.transport_usage(transport_period_usage(spark, root))


def report_transport_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Transport types by mean efficiency ratio, top ten."""
    return reports.transport_efficiency(transport_efficiency(spark, root))


def report_performance(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per courier and department, times, transport totals."""
    return reports.performance(courier_general_stats(spark, root), dept_general_stats(spark, root),
                               transport_general_stats(spark, root), dept_trends(spark, root))


def report_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Department and processing-time views per period side by side."""
    return reports.comparison(dept_period_summary(spark, root),
                              proc_period_comparison(spark, root))


def series_courier_hist(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: histogram of the top couriers' mean delivery times."""
    return series.courier_hist(courier_top_performers(spark, root))


def series_utilization_hist(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: histogram of transport utilization scores."""
    return series.utilization_hist(transport_most_used(spark, root))


def series_dept_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: share of deliveries per department type."""
    return series.dept_type_share(dept_type_by_period(spark, root))


def series_parcel_share(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: share of transported deliveries per parcel type."""
    return series.parcel_share(transport_parcel_by_period(spark, root))


def series_transport_regions(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: the eight regions with most transported deliveries."""
    return series.transport_regions(transport_region_by_period(spark, root))


def series_transport_profile(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: per transport type, mean time, departments, mean weight limit."""
    return series.transport_profile(transport_period_usage(spark, root),
                                    transport_parcel_by_period(spark, root))


def series_transport_changes(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: deliveries change between periods with its direction."""
    return series.transport_changes(transport_changes(spark, root))


def series_courier_regions(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: courier figures of the first eight regions by name."""
    return series.courier_regions(courier_by_region(spark, root))


def series_proc_trends(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: processing-time lines of the first five parcel types by name."""
    return series.proc_trends(proc_trends(spark, root))


def series_dept_regions(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: deliveries and processing time per department region and period."""
    return series.dept_regions(dept_region_by_period(spark, root))


def series_transport_periods(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: deliveries and utilization score per period, all transports."""
    return series.transport_periods(transport_period_usage(spark, root))


def series_direct(spark: SparkSession, root: str) -> DataFrame:
    """About twenty (series, x, y) projections of the analysis results."""
    # Both working tables are joined once; all results read the stored rows.
    cd = stored_copy(_cd_numeric(spark, root).drop("courier_phone", "parcel_description", "country_name"), "courier-rows")
    dpz = stored_copy(_dpz(spark, root).drop("department_address", "department_country"), "periodic-rows")
    summary, comparison = department.period_summary(dpz), processing.period_comparison(dpz)
    tables = {
        "courier_top_performers": courier.top_performers(courier.courier_performance(cd)),
        "courier_by_region": courier.by_region(cd),
        "dept_period_summary": summary,
        "proc_period_comparison": comparison,
        "proc_period_changes": processing.period_changes(comparison),
        "dept_period_comparison": department.period_comparison(summary),
        "transport_trends": transport.trends(dpz),
        "transport_efficiency": transport.efficiency(dpz),
        "transport_changes": transport.changes(dpz),
        "dept_top_busy": department.top_busy(department.period_workload(dpz)),
        "transport_most_used": transport.most_used(transport.period_usage(dpz)),
        "proc_efficient_depts": processing.efficient_depts(processing.dept_efficiency(dpz)),
    }
    return series.direct(tables)


# --- extracts, snapshots and runs ------------------------------------------------------

def extract_courier_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Build the courier extract, publish it as a new snapshot, return the snapshot."""
    runs.write_extract(spark, root, runs.COURIER_EXTRACT)
    return Store(spark, root).latest_snapshot(runs.COURIER_EXTRACT)


def extract_delivery_periodic(spark: SparkSession, root: str) -> DataFrame:
    """Build the periodic extract, publish it as a new snapshot, return the snapshot."""
    runs.write_extract(spark, root, runs.PERIODIC_EXTRACT)
    return Store(spark, root).latest_snapshot(runs.PERIODIC_EXTRACT)


def snapshot_latest(spark: SparkSession, root: str) -> DataFrame:
    """Store both extracts twice and read back the newest snapshot of each."""
    for _ in range(2):
        for name in (runs.COURIER_EXTRACT, runs.PERIODIC_EXTRACT):
            runs.write_extract(spark, root, name)
    return latest_snapshots(spark, root)


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest snapshot of each extract, as (extract, row_id)."""
    store = Store(spark, root)
    cd = store.latest_snapshot(runs.COURIER_EXTRACT)
    dp = store.latest_snapshot(runs.PERIODIC_EXTRACT)
    return (cd.select(F.lit(runs.COURIER_EXTRACT).alias("extract"),
                      F.col("courier_delivery_id").alias("row_id"))
            .unionByName(dp.select(F.lit(runs.PERIODIC_EXTRACT).alias("extract"),
                                   F.col("delivery_id").alias("row_id"))))


def snapshot_validate(spark: SparkSession, root: str) -> DataFrame:
    """Records, columns and validity of the newest snapshots of both extracts
    (written first where none is stored)."""
    for name in runs.EXPECTED_COLUMNS:
        runs.newest_extract(spark, root, name)
    return runs.validate_extracts(spark, root)


def csv_extract_coerced(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the courier extract through header CSV with a fixed schema."""
    cd = _cd(spark, root)
    path = f"{Store(spark, root).root}/csv/courier_delivery/run_ts={new_stamp()}"
    csv_extract.write_csv(cd, path)
    return csv_extract.read_csv(spark, path, cd.columns)


def courier_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Courier analysis on the newest snapshot: five stored result tables."""
    return runs.analysis_run(spark, root, "courier")


def department_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Department workload analysis on the newest snapshot: nine stored tables."""
    return runs.analysis_run(spark, root, "department")


def processing_time_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Processing-time analysis on the newest snapshot: nine stored tables."""
    return runs.analysis_run(spark, root, "processing_time")


def transport_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Transport-use analysis on the newest snapshot: ten stored tables."""
    return runs.analysis_run(spark, root, "transport")


def efficiency_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency components on the newest snapshot, stored with a run summary."""
    return runs.efficiency_run(spark, root)


def run_all_analyses(spark: SparkSession, root: str) -> DataFrame:
    """The four analyses on shared inputs, failures isolated."""
    return runs.run_all_analyses(spark, root)


def run_all_science(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The six data-science components, failures isolated."""
    return runs.run_all_science(spark, root, as_of or dt.date.today())


def _ensure_results(spark: SparkSession, root: str) -> None:
    """Run every analysis that has no stored result yet."""
    stored = Store(spark, root).commits().where("kind = 'result'").select("analysis_type").distinct()
    if {kind for _, kind, *_ in runs.ANALYSES} - {r[0] for r in stored.collect()}:
        runs.run_all_analyses(spark, root)


def report_build_run(spark: SparkSession, root: str) -> DataFrame:
    """Report tables from the newest stored analysis results (running the
    analyses first when nothing is stored yet)."""
    _ensure_results(spark, root)
    return runs.report_build(spark, root)


def full_cycle_run(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Extract, analyses, data science and reports, resumable by stage."""
    return runs.full_cycle(spark, root, as_of or dt.date.today())


# --- incremental loads -----------------------------------------------------------------

FACT_COLUMNS = ["courier_delivery_id", "courier_id", "location_id", "parcel_id",
                "delivery_duration", "previous_delta_delivery_duration", "recive_date_id",
                "issue_date_id", "loaded_at"]
PERIODIC_KEY = ["department_id", "parcel_type_id", "transport_body_type_id", "start_period_id"]
PERIODIC_COLUMNS = PERIODIC_KEY + ["delivery_id", "end_period_id", "deliveries_count",
                                   "average_dwell_parcel_type", "deliveries_share_percentage",
                                   "loaded_at"]


def incremental_courier_merge(spark: SparkSession, root: str) -> DataFrame:
    """Load courier deliveries by load year into a target keyed by delivery id;
    repeated and re-delivered rows land once, reruns change nothing."""
    base = f"{Store(spark, root).root}/merge/courier_delivery_fact"
    source = (Warehouse(spark, root).table("courier_delivery_fact")
              .withColumn("_load_batch", F.year("loaded_at")))
    incremental.load_in_batches(
        spark, source, "_load_batch", f"{base}/table",
        lambda s, t, b: incremental.insert_new(s, t, b, "courier_delivery_id"),
        f"{base}/_batches")
    return incremental.read_target(spark, f"{base}/table", FACT_COLUMNS)


def periodic_fact_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current state of the periodic facts: per natural key the latest loaded row."""
    base = f"{Store(spark, root).root}/upsert/delivery_periodic_fact-by-month"
    source = (Warehouse(spark, root).table("delivery_periodic_fact")
              .withColumn("_load_batch", F.year("loaded_at")))
    incremental.load_in_batches(
        spark, source, "_load_batch", f"{base}/table",
        lambda s, t, b: incremental.upsert_latest(s, t, b, PERIODIC_KEY, ["loaded_at", "delivery_id"],
                                                  F.floor(F.col("start_period_id") / 100)),
        f"{base}/_batches")
    return incremental.read_target(spark, f"{base}/table", PERIODIC_COLUMNS)


def report_trend_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean deliveries per (department, period) row of the department trends."""
    return reports.trend_mean(dept_trends(spark, root))


def forecast_baseline_top(spark: SparkSession, root: str,
                          as_of: dt.date | None = None) -> DataFrame:
    """Ten largest baseline forecast rows (department mean as the forecast)."""
    return forecast.baseline_top(forecasting.template(spark, root, as_of or dt.date.today()))


def result_store_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest stored run of each analysis result (running the analyses first
    when nothing is stored yet): result, analysis_type, run stamp, rows."""
    _ensure_results(spark, root)
    return runs.latest_results(spark, root)


def snapshot_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Publish the courier extract as a stamped snapshot and read that very
    snapshot back (by its stamp), as later runs do."""
    store = Store(spark, root)
    stamp = runs.write_extract(spark, root, runs.COURIER_EXTRACT)
    return spark.read.parquet(store.snapshot_path(runs.COURIER_EXTRACT, stamp))


def result_store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store the regional courier roll-up under a new run stamp and read back
    the newest stored run of it."""
    store = Store(spark, root)
    store.write_result("courier_by_region", "courier_performance",
                       courier_by_region(spark, root), new_stamp())
    return store.latest_result("courier_by_region")


# --- planning and upkeep ---------------------------------------------------------------

def courier_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each starting month's couriers that still deliver in later months."""
    return planning.cohort_retention(_cd(spark, root))


def courier_region_delay(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries handed over after the day they were received, per region and month."""
    return planning.region_delay(_cd(spark, root))


def dept_rebalancing_run(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that busy departments should hand to others of their kind in the city."""
    wh = Warehouse(spark, root)
    return rebalancing.moves(rebalancing.monthly_loads(wh.table("delivery_periodic_fact")),
                             upkeep.cleaned(wh.table("department_dim"), "department_dim"))


def region_daily_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Parcels waiting for handover in each region at the end of every day."""
    return routes.daily_backlog(_cd(spark, root), Warehouse(spark, root).table("date_dim"))


def courier_city_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Cities that the same courier serves on the same day."""
    return routes.city_pairs(_cd(spark, root))


def region_parcel_load(spark: SparkSession, root: str) -> DataFrame:
    """Weight and volume of the parcels delivered per region and month."""
    return planning.region_parcel_load(_cd(spark, root))


def dept_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Departments whose month departs sharply from their own past year."""
    return planning.volume_alerts(Warehouse(spark, root).table("delivery_periodic_fact"))


def period_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """How each month's delivery total was revised as late rows arrived."""
    return planning.revision_history(Warehouse(spark, root).table("delivery_periodic_fact"))


def warehouse_quality_run(spark: SparkSession, root: str) -> DataFrame:
    """Count faulty fact rows and quarantine those that the extracts drop."""
    return upkeep.quality_run(spark, root)


def master_data_cleanup_run(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned courier and department tables; list every changed value."""
    return upkeep.cleanup_run(spark, root)


def forecast_backtest_run(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of the newest year by a model of the earlier ones, against deliveries."""
    return forecasting.backtest_run(spark, root)


def forecast_text_training_run(spark: SparkSession, root: str) -> DataFrame:
    """Train the forecast with text columns too; the codes of their labels."""
    return forecasting.text_training_run(spark, root)
