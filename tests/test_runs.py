"""Runs that store several results, on a small warehouse."""

from __future__ import annotations

import pytest

from parcelsight import jobs
from parcelsight.sources.store import Store
from tests.conftest import data_dir


@pytest.mark.parametrize("run, results", [(jobs.department_analysis_run, 9), (jobs.processing_time_analysis_run, 9),
                                          (jobs.transport_analysis_run, 10)], ids=["department", "processing", "transport"])
def test_analysis_runs_store_all_their_results(spark, run, results):
    root = data_dir("sf0.001")
    done = run(spark, root).collect()
    assert len(done) == results
    for r in done:
        assert Store(spark, root).latest_result(r["result"]).count() == r["rows"]


def test_efficiency_and_science_runs_succeed(spark):
    root = data_dir("sf0.001")
    assert all(r["succeeded"] for r in jobs.efficiency_analysis_run(spark, root).collect())
    components = {r["component"]: r["succeeded"] for r in jobs.run_all_science(spark, root).collect()}
    assert len(components) == 6 and all(components.values())
    newest = {r["result"] for r in jobs.result_store_latest(spark, root).collect()}
    assert {"eff_dept_anomaly", "forecast_rollups"} <= newest


def test_backtest_covers_the_newest_year(spark):
    months = jobs.forecast_backtest_run(spark, data_dir("sf0.001")).collect()
    assert {r["start_year"] for r in months} == {2025}
    assert sorted(r["start_month"] for r in months) == list(range(1, 13))
    assert all(r["model_mae"] is not None and r["predicted_deliveries"] >= 0 for r in months)
