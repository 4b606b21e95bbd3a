"""Steps that would repeat work or widen shuffles on large tables."""

from __future__ import annotations

from parcelsight.operators import courier, forecast
from parcelsight.plans import forecasting, runs
from parcelsight.sources import csv_extract, extracts
from parcelsight.sources.store import Store, new_stamp
from parcelsight.sources.warehouse import Warehouse


def test_snapshot_computes_its_rows_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(100).mapInArrow(counted, "id long")
    store = Store(spark, "made-up", str(tmp_path))
    store.write_snapshot("numbers", rows)
    assert seen.value == store.latest_snapshot("numbers").count() == 100


def test_places_join_after_the_shuffled_tables(spark, sf):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = extracts.courier_delivery(Warehouse(spark, sf))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.index("BroadcastHashJoin") < plan.index("SortMergeJoin")


def test_csv_extract_is_compressed(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a, b")], "courier_id long, courier_name string")
    csv_extract.write_csv(rows, f"{tmp_path}/cd")
    assert list(tmp_path.glob("cd/*.csv.gz")) and not list(tmp_path.glob("cd/*.csv"))
    assert [tuple(r) for r in csv_extract.read_csv(spark, f"{tmp_path}/cd", rows.columns).collect()] == [(1, "a, b")]


def test_top_performers_read_the_stored_performance(spark, sf, tmp_path, monkeypatch):
    calls, performance = [], courier.courier_performance
    monkeypatch.setattr(courier, "courier_performance", lambda cd: calls.append(1) or performance(cd))
    cd = courier.coerce_numbers(extracts.courier_delivery(Warehouse(spark, sf)))
    store, stamp = Store(spark, "made-up", str(tmp_path)), new_stamp()
    wanted = {name: build for name, build in runs._courier_results().items() if "perform" in name}
    assert [rows is not None for *_, rows in runs._run_results(store, "courier_performance", cd, wanted, stamp)] == [True, True]
    assert len(calls) == 1
    expected = courier.top_performers(performance(cd)).collect()
    assert store.latest_result("courier_top_performers").orderBy("rank").collect() == expected


def test_courier_results_read_the_snapshot_itself(spark, sf):
    source = runs._prepared_source(spark, sf, runs.COURIER_EXTRACT)
    snapshot = runs.newest_extract(spark, sf, runs.COURIER_EXTRACT)
    assert sorted(source.inputFiles()) == sorted(snapshot.inputFiles())


def test_forecast_rows_are_joined_once(spark, sf):
    files = forecasting.split_rows(spark, sf).inputFiles()
    assert files and not any("delivery_periodic_fact" in f for f in files)
    columns = forecasting.split_rows(spark, sf).sparkSession.read.parquet(*files).columns
    assert set(columns) == {"delivery_id", forecast.TARGET, *forecast.FEATURES}


def test_forest_keeps_each_rows_place_in_its_trees():
    assert forecast.forecast_pipeline().getStages()[-1].getCacheNodeIds()


def test_only_columns_with_nulls_need_a_mean(spark, monkeypatch):
    summed, exact_avg = [], forecast.exact_avg
    monkeypatch.setattr(forecast, "exact_avg", lambda c: summed.append(c) or exact_avg(c))
    rows = spark.createDataFrame(
        [(i, 5, None if i == 2 else 2.0 * i, *[1.0] * (len(forecast.FEATURES) - 1)) for i in range(4)],
        ["delivery_id", forecast.TARGET, *forecast.FEATURES])
    filled = forecast.prepared(rows).orderBy("delivery_id").select("department_id").collect()
    assert [r[0] for r in filled] == [0.0, 2.0, 8 / 3, 6.0] and len(summed) == 1
