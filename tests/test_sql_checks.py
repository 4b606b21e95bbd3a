"""Every job that plain SQL can state is checked against its reference
statement run by DuckDB over the same warehouse tables."""

from __future__ import annotations

import pytest

from parcelsight import jobs
from parcelsight.operators import (courier, department, efficiency, forecast, incremental,
                                  labels, periodic, planning, processing, reports, routes, series, transport)
from parcelsight.plans import upkeep
from parcelsight.sources import csv_extract, extracts
from tests.compare import assert_same

CHECKS = [
    (jobs.extract_courier_delivery, extracts.COURIER_DELIVERY_SQL),
    (jobs.extract_delivery_periodic, extracts.DELIVERY_PERIODIC_SQL),
    (jobs.csv_extract_coerced, csv_extract.CSV_EXTRACT_COERCED_SQL),
    (jobs.snapshot_roundtrip, extracts.COURIER_DELIVERY_SQL),
    (jobs.result_store_roundtrip, courier.COURIER_BY_REGION_SQL),
    (jobs.incremental_courier_merge, incremental.COURIER_MERGE_SQL),
    (jobs.periodic_fact_upsert, incremental.PERIODIC_UPSERT_SQL),
    (jobs.courier_performance, courier.COURIER_PERFORMANCE_SQL),
    (jobs.courier_top_performers, courier.COURIER_TOP_PERFORMERS_SQL),
    (jobs.courier_by_region, courier.COURIER_BY_REGION_SQL),
    (jobs.courier_by_city, courier.COURIER_BY_CITY_SQL),
    (jobs.courier_general_stats, courier.COURIER_GENERAL_STATS_SQL),
    (jobs.courier_time_percentiles, courier.COURIER_TIME_PERCENTILES_SQL),
    (jobs.courier_region_month, courier.COURIER_REGION_MONTH_SQL),
    (jobs.periodic_prepared, periodic.PERIODIC_PREPARED_SQL),
    (jobs.dept_period_workload, department.DEPT_PERIOD_WORKLOAD_SQL),
    (jobs.dept_trends, department.DEPT_TRENDS_SQL),
    (jobs.dept_period_summary, department.DEPT_PERIOD_SUMMARY_SQL),
    (jobs.dept_top_busy, department.DEPT_TOP_BUSY_SQL),
    (jobs.dept_type_by_period, department.DEPT_TYPE_BY_PERIOD_SQL),
    (jobs.dept_region_by_period, department.DEPT_REGION_BY_PERIOD_SQL),
    (jobs.dept_period_comparison, department.DEPT_PERIOD_COMPARISON_SQL),
    (jobs.dept_city_by_period, department.DEPT_CITY_BY_PERIOD_SQL),
    (jobs.dept_general_stats, department.DEPT_GENERAL_STATS_SQL),
    (jobs.proc_period_parcel, processing.PROC_PERIOD_PARCEL_SQL),
    (jobs.proc_trends, processing.PROC_TRENDS_SQL),
    (jobs.proc_period_comparison, processing.PROC_PERIOD_COMPARISON_SQL),
    (jobs.proc_complex_parcels, processing.PROC_COMPLEX_PARCELS_SQL),
    (jobs.proc_dept_efficiency, processing.PROC_DEPT_EFFICIENCY_SQL),
    (jobs.proc_efficient_depts, processing.PROC_EFFICIENT_DEPTS_SQL),
    (jobs.proc_region_by_period, processing.PROC_REGION_BY_PERIOD_SQL),
    (jobs.proc_period_changes, processing.PROC_PERIOD_CHANGES_SQL),
    (jobs.proc_general_stats, processing.PROC_GENERAL_STATS_SQL),
    (jobs.transport_period_usage, transport.TRANSPORT_PERIOD_USAGE_SQL),
    (jobs.transport_trends, transport.TRANSPORT_TRENDS_SQL),
    (jobs.transport_efficiency, transport.TRANSPORT_EFFICIENCY_SQL),
    (jobs.transport_efficient_by_period, transport.TRANSPORT_EFFICIENT_BY_PERIOD_SQL),
    (jobs.transport_parcel_by_period, transport.TRANSPORT_PARCEL_BY_PERIOD_SQL),
    (jobs.transport_region_by_period, transport.TRANSPORT_REGION_BY_PERIOD_SQL),
    (jobs.transport_dept_by_period, transport.TRANSPORT_DEPT_BY_PERIOD_SQL),
    (jobs.transport_changes, transport.TRANSPORT_CHANGES_SQL),
    (jobs.transport_most_used, transport.TRANSPORT_MOST_USED_SQL),
    (jobs.transport_general_stats, transport.TRANSPORT_GENERAL_STATS_SQL),
    (jobs.eff_dept_performance, efficiency.EFF_DEPT_PERFORMANCE_SQL),
    (jobs.eff_dept_category, efficiency.EFF_DEPT_CATEGORY_SQL),
    (jobs.eff_dept_standardized, efficiency.EFF_DEPT_STANDARDIZED_SQL),
    (jobs.eff_transport, efficiency.EFF_TRANSPORT_SQL),
    (jobs.eff_monthly, efficiency.EFF_MONTHLY_SQL),
    (jobs.eff_seasonal, efficiency.EFF_SEASONAL_SQL),
    (jobs.eff_recommendations_by_priority, efficiency.EFF_RECOMMENDATIONS_BY_PRIORITY_SQL),
    (jobs.eff_highlights, efficiency.EFF_HIGHLIGHTS_SQL),
    (jobs.forecast_features, forecast.FORECAST_FEATURES_SQL),
    (jobs.forecast_prepared, forecast.FORECAST_PREPARED_SQL),
    (jobs.report_executive_kpis, reports.REPORT_EXECUTIVE_KPIS_SQL),
    (jobs.report_executive_top, reports.REPORT_EXECUTIVE_TOP_SQL),
    (jobs.report_alerts, reports.REPORT_ALERTS_SQL),
    (jobs.report_courier_regions, reports.REPORT_COURIER_REGIONS_SQL),
    (jobs.report_detailed_periods, reports.REPORT_DETAILED_PERIODS_SQL),
    (jobs.report_transport_usage, reports.REPORT_TRANSPORT_USAGE_SQL),
    (jobs.report_transport_efficiency, reports.REPORT_TRANSPORT_EFFICIENCY_SQL),
    (jobs.report_performance, reports.REPORT_PERFORMANCE_SQL),
    (jobs.report_comparison, reports.REPORT_COMPARISON_SQL),
    (jobs.report_trend_mean, reports.REPORT_TREND_MEAN_SQL),
    (jobs.courier_cohort_retention, planning.COHORT_RETENTION_SQL),
    (jobs.courier_region_delay, planning.REGION_DELAY_SQL),
    (jobs.region_daily_backlog, routes.DAILY_BACKLOG_SQL),
    (jobs.courier_city_pairs, routes.CITY_PAIRS_SQL),
    (jobs.region_parcel_load, planning.REGION_PARCEL_LOAD_SQL),
    (jobs.dept_volume_alerts, planning.VOLUME_ALERTS_SQL),
    (jobs.period_revision_history, planning.REVISION_HISTORY_SQL),
    (jobs.warehouse_quality_run, upkeep.QUALITY_SQL),
    (jobs.forecast_text_training_run, labels.TEXT_LABELS_SQL),
    (jobs.series_dept_regions, series.SERIES_DEPT_REGIONS_SQL),
    (jobs.series_transport_periods, series.SERIES_TRANSPORT_PERIODS_SQL),
    (jobs.series_courier_hist, series.SERIES_COURIER_HIST_SQL),
    (jobs.series_utilization_hist, series.SERIES_UTILIZATION_HIST_SQL),
    (jobs.series_dept_type_share, series.SERIES_DEPT_TYPE_SHARE_SQL),
    (jobs.series_parcel_share, series.SERIES_PARCEL_SHARE_SQL),
    (jobs.series_transport_regions, series.SERIES_TRANSPORT_REGIONS_SQL),
    (jobs.series_transport_profile, series.SERIES_TRANSPORT_PROFILE_SQL),
    (jobs.series_transport_changes, series.SERIES_TRANSPORT_CHANGES_SQL),
    (jobs.series_courier_regions, series.SERIES_COURIER_REGIONS_SQL),
    (jobs.series_proc_trends, series.SERIES_PROC_TRENDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
def test_matches_sql(spark, duck_factory, job, sql, scale):
    from tests.conftest import data_dir
    root = data_dir(scale)
    assert_same(job(spark, root), duck_factory(root), sql)


AS_OF = __import__("datetime").date(2025, 12, 15)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_template_matches_sql(spark, duck_factory, scale):
    from tests.conftest import data_dir
    root = data_dir(scale)
    assert_same(jobs.forecast_template(spark, root, AS_OF), duck_factory(root),
                forecast.forecast_template_sql(AS_OF))
    assert_same(jobs.forecast_baseline_by_region(spark, root, AS_OF), duck_factory(root),
                forecast.forecast_baseline_by_region_sql(AS_OF))
    assert_same(jobs.forecast_baseline_top(spark, root, AS_OF), duck_factory(root),
                forecast.forecast_baseline_top_sql(AS_OF))
