"""Checks of the jobs whose output is not fixed by plain SQL: isolation
forest flags, the reproducible split, forecast training and forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelsight import jobs
from parcelsight.operators import forecast, isolation
from tests.conftest import data_dir

AS_OF = dt.date(2025, 12, 15)


def test_isolation_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(7)
    rows = [(i, *map(float, rng.normal(0, 1, 3))) for i in range(300)]
    rows += [(1000 + i, 12.0 + i, -11.0, 10.0) for i in range(5)]   # planted outliers
    df = spark.createDataFrame(rows, "k bigint, a double, b double, c double")
    out = isolation.isolation_forest(df.repartition(4), ["k"], ["a", "b", "c"]).collect()
    flagged = {r["k"] for r in out if r["is_anomaly"]}
    assert {1000, 1001, 1002, 1003, 1004} <= flagged
    assert 0.05 <= len(flagged) / len(out) <= 0.15
    again = isolation.isolation_forest(df.repartition(7), ["k"], ["a", "b", "c"]).collect()
    assert {r["k"] for r in again if r["is_anomaly"]} == flagged


def test_department_anomaly_share(spark):
    out = jobs.eff_dept_anomaly(spark, data_dir("sf0.1")).collect()
    share = sum(r["is_anomaly"] for r in out) / len(out)
    assert 0.07 <= share <= 0.13
    assert all(0.0 < r["anomaly_score"] < 1.0 for r in out)


def test_split_share_and_stability(spark):
    root = data_dir("sf0.01")
    a = {r["delivery_id"]: r["is_test"] for r in jobs.forecast_split(spark, root).collect()}
    share = sum(a.values()) / len(a)
    assert abs(share - 0.2) <= 0.01
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["delivery_id"]: r["is_test"] for r in jobs.forecast_split(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_split_keeps_repeated_ids_together(spark):
    rows = [(i % 1500, float(i)) for i in range(3000)]
    prep = spark.createDataFrame(rows, "delivery_id bigint, label double")
    sides = (forecast.split(prep).groupBy("delivery_id")
             .agg(F.count_distinct("is_test").alias("sides")).agg(F.max("sides")).first()[0])
    assert sides == 1


def test_template_takes_first_non_null_by_id(spark):
    feats = spark.createDataFrame(
        [(3, 1, 1, 1, None, "B", 5.0), (1, 1, 1, 1, None, None, None), (2, 1, 1, 1, 7, "A", 4.0)],
        "delivery_id bigint, department_id bigint, parcel_type_id int, "
        "transport_body_type_id int, period_duration int, department_number string, "
        "parcel_volume double")
    for c in forecast.TEMPLATE_COLUMNS + forecast.FEATURES:
        if c not in feats.columns:
            feats = feats.withColumn(c, F.lit(None).cast("double"))
    row = forecast.template(feats, dt.date(2024, 12, 3)).first()
    assert row["department_number"] == "A" and row["period_duration"] == 7
    assert row["parcel_volume"] == 4.0
    assert (row["start_month"], row["start_year"], row["is_winter"]) == (1, 2025, 1)


@pytest.fixture(scope="module")
def trained(spark):
    root = data_dir("sf0.001")
    return root, jobs.forecast_training_run(spark, root).first()


def test_training_metrics_laws(spark, trained):
    root, m = trained
    prepared = jobs.forecast_prepared(spark, root).count()
    assert m["train_rows"] + m["test_rows"] == prepared
    assert m["mse"] >= 0 and m["mae"] >= 0
    assert m["rmse"] == pytest.approx(m["mse"] ** 0.5)
    assert m["train_r2"] <= 1 and m["test_r2"] <= 1


def test_feature_importance(spark, trained):
    root, _ = trained
    rows = jobs.forecast_feature_importance(spark, root).orderBy("rank").collect()
    assert len(rows) == 19 and [r["rank"] for r in rows] == list(range(1, 20))
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-6)
    assert all(r["importance"] >= 0 for r in rows)


def test_forecast_laws(spark, trained):
    root, _ = trained
    pred = jobs.forecast_next_month(spark, root, AS_OF)
    rows = pred.collect()
    assert len(rows) == jobs.forecast_template(spark, root, AS_OF).count()
    assert all(r["predicted_deliveries"] >= 0 for r in rows)
    assert all(r["predicted_deliveries"] == 0 for r in rows if r["confidence"] == "low")
    assert {(r["forecast_month"], r["forecast_year"]) for r in rows} == {(1, 2026)}
    roll = jobs.forecast_rollups(spark, root, AS_OF).collect()
    total = next(r["value"] for r in roll if r["section"] == "summary"
                 and r["item"] == "total_predicted")
    assert sum(r["value"] for r in roll if r["section"] == "region") == total
    assert sum(r["value"] for r in roll if r["section"] == "parcel_type") == total
    assert len([r for r in roll if r["section"] == "top"]) == min(10, len(rows))
    summary = jobs.forecast_department(spark, root).collect()
    assert [r["department_number"] for r in summary] == ["total_predicted", "forecast_rows",
                                                         "departments"]
    one = rows[0]["department_id"]
    dept = jobs.forecast_department(spark, root, one).collect()
    assert dept and all(r["department_id"] == one for r in dept)
    run = jobs.forecast_next_month_run(spark, root, AS_OF).first()
    assert run["forecast_rows"] == len(rows) and run["total_predicted"] >= 0


def test_approx_region_stats_within_bounds(spark):
    root = data_dir("sf0.1")
    approx = {r["region_name"]: r for r in jobs.approx_courier_region_stats(spark, root).collect()}
    exact = {r["region_name"]: r for r in jobs.courier_by_region(spark, root).collect()}
    assert set(approx) == set(exact)
    cd = jobs.extract_courier_delivery_rows(spark, root).select(
        "region_name", F.coalesce(F.col("delivery_time_minutes"), F.lit(0)).alias("t"))
    for region, row in approx.items():
        assert row["total_deliveries"] == exact[region]["total_deliveries"]
        true_n = exact[region]["unique_couriers"]
        assert abs(row["approx_couriers"] - true_n) <= 0.05 * true_n
        times = cd.where(F.col("region_name") == region)
        n = row["total_deliveries"]
        below = times.where(F.col("t") < row["approx_median_time"]).count()
        at_most = times.where(F.col("t") <= row["approx_median_time"]).count()
        middle = n / 2
        # Some rank of the returned value lies within 1 % of n from the middle.
        assert below - 0.01 * n <= middle <= at_most + 0.01 * n


def test_recommendations_carry_texts(spark):
    recs = jobs.eff_recommendations(spark, data_dir("sf0.01")).collect()
    assert recs and all(r["issues"] and r["suggestions"] for r in recs)
    kinds = {r["type"] for r in recs}
    assert {"transport_optimization", "seasonal_planning"} <= kinds
    assert len([r for r in recs if r["type"] == "transport_optimization"]) == 3
    by_priority = {r["priority"]: r["recommendations"] for r in
                   jobs.eff_recommendations_by_priority(spark, data_dir("sf0.01")).collect()}
    assert sum(by_priority.values()) == len(recs)


def test_backtest_sees_nothing_of_the_newest_year(spark):
    from parcelsight.sources import extracts
    from parcelsight.sources.warehouse import Warehouse
    rows = extracts.delivery_periodic(Warehouse(spark, data_dir("sf0.001"))).where("deliveries_count IS NOT NULL")
    past, unseen = rows.where("start_year < 2025"), rows.where("start_year = 2025")
    model = forecast.fit(forecast.prepared(forecast.features(past)), num_trees=5, partitions=4)
    plain = forecast.backtest(model, past, unseen).orderBy("start_month").collect()
    # Other measures in the newest year change the errors, not the forecast.
    changed = unseen.withColumns({"deliveries_count": F.col("deliveries_count") * 7 + 1, "processing_time_hours": F.lit(1e6),
                                  "deliveries_share_percentage": F.lit(99.0)})
    other = forecast.backtest(model, past, changed).orderBy("start_month").collect()
    assert [round(r["predicted_deliveries"], 6) for r in plain] == [round(r["predicted_deliveries"], 6) for r in other]
    assert sum(r["test_rows"] for r in plain) == unseen.count() > 0
    assert plain[0]["actual_deliveries"] != other[0]["actual_deliveries"]
