"""Stored snapshots and results, runs, incremental loads and the CSV round trip."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from parcelsight import jobs
from parcelsight.operators import efficiency, incremental
from parcelsight.plans import runs
from parcelsight.sources import csv_extract, extracts
from parcelsight.sources.store import EmptyExtractError, Store
from parcelsight.sources.warehouse import Warehouse
from tests.conftest import data_dir


@pytest.fixture()
def store(spark):
    # A fresh store folder per test, under this run's own temporary folder.
    return Store(spark, data_dir("sf0.001"), base=tempfile.mkdtemp(prefix="store-test-"))


def test_newest_snapshot_wins_and_older_is_not_read(spark, store):
    cd = runs.extract(spark, data_dir("sf0.001"), runs.COURIER_EXTRACT)
    older = cd.where(F.col("courier_delivery_id") % 2 == 0)     # made smaller to tell apart
    store.write_snapshot("courier_delivery", older)
    store.write_snapshot("courier_delivery", cd)
    latest = store.latest_snapshot("courier_delivery")
    assert latest.count() == cd.count()
    assert "run_ts" not in latest.columns


def test_empty_extract_is_refused(spark, store):
    cd = runs.extract(spark, data_dir("sf0.001"), runs.COURIER_EXTRACT).limit(0)
    with pytest.raises(EmptyExtractError):
        store.write_snapshot("courier_delivery", cd)
    assert store.latest_snapshot("courier_delivery") is None


def test_snapshot_validate(spark):
    got = {r["extract"]: r for r in jobs.snapshot_validate(spark, data_dir("sf0.001")).collect()}
    assert got["courier_delivery"]["columns"] == 16 and got["delivery_periodic"]["columns"] == 25
    assert got["courier_delivery"]["is_valid"] and got["delivery_periodic"]["is_valid"]


def test_snapshot_latest_matches_extracts(spark):
    root = data_dir("sf0.001")
    got = jobs.snapshot_latest(spark, root).groupBy("extract").count().collect()
    counts = {r["extract"]: r["count"] for r in got}
    assert counts["courier_delivery"] == jobs.extract_courier_delivery_rows(spark, root).count()
    assert counts["delivery_periodic"] == jobs.extract_delivery_periodic_rows(spark, root).count()


def test_analysis_runs_store_every_result(spark):
    root = data_dir("sf0.001")
    summary = {r["analysis"]: r for r in jobs.run_all_analyses(spark, root).collect()}
    assert {k: v["results"] for k, v in summary.items()} == {
        "courier": 5, "department": 9, "processing_time": 9, "transport": 10}
    assert all(v["succeeded"] for v in summary.values())
    courier_rows = {r["result"]: r["rows"] for r in
                    jobs.courier_analysis_run(spark, root).collect()}
    assert courier_rows["courier_by_region"] == jobs.courier_by_region(spark, root).count()
    assert courier_rows["courier_top_performers"] == jobs.courier_top_performers(
        spark, root).count()
    assert summary["courier"]["rows"] == sum(courier_rows.values())
    built = {r["result"]: r["rows"] for r in jobs.report_build_run(spark, root).collect()}
    assert built["report_alerts"] == jobs.report_alerts(spark, root).count()
    assert all(v is not None for v in built.values())
    # Chart series read off the stored results equal those computed afresh.
    assert (sorted(runs.series_from_store(spark, root).collect())
            == sorted(jobs.series_direct(spark, root).collect()))


def test_incremental_merge_is_idempotent(spark):
    root = data_dir("odd")
    target = tempfile.mkdtemp(prefix="merge-test-") + "/t"
    facts = spark.read.parquet(f"{root}/courier_delivery_fact.parquet")
    batches = facts.withColumn("b", F.year("loaded_at"))
    years = sorted(r[0] for r in batches.select("b").distinct().collect())
    for y in years:
        incremental.insert_new(spark, target, batches.where(F.col("b") == y).drop("b"),
                               "courier_delivery_id")
    first = incremental.read_target(spark, target, facts.columns).count()
    incremental.insert_new(spark, target, batches.where(F.col("b") == years[-1]).drop("b"),
                           "courier_delivery_id")
    incremental.insert_new(spark, target, facts, "courier_delivery_id")
    assert incremental.read_target(spark, target, facts.columns).count() == first
    assert first == facts.select("courier_delivery_id").distinct().count()


def test_upsert_is_order_independent(spark):
    root = data_dir("odd")
    keys = ["department_id", "parcel_type_id", "transport_body_type_id", "start_period_id"]
    facts = spark.read.parquet(f"{root}/delivery_periodic_fact.parquet")
    stepwise = tempfile.mkdtemp(prefix="upsert-test-") + "/a"
    at_once = tempfile.mkdtemp(prefix="upsert-test-") + "/b"
    batches = facts.withColumn("b", F.year("loaded_at"))
    for y in sorted(r[0] for r in batches.select("b").distinct().collect()):
        incremental.upsert_latest(spark, stepwise, batches.where(F.col("b") == y).drop("b"),
                                  keys, ["loaded_at", "delivery_id"])
    incremental.upsert_latest(spark, at_once, facts, keys, ["loaded_at", "delivery_id"])
    incremental.upsert_latest(spark, at_once, facts, keys, ["loaded_at", "delivery_id"])
    a = sorted(incremental.read_target(spark, stepwise, facts.columns).collect())
    b = sorted(incremental.read_target(spark, at_once, facts.columns).collect())
    assert a == b and len(a) == facts.select(*keys).distinct().count()


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows for the test: commas, quotes, line breaks, blanks, Unicode.
    rows = [(1, 2, 'Anna "A", Ko', None, 3, "Lviv\nCentre", " North ", "Україна", 4,
             "box,  big", 2.5, " 12 ", 10, -1, 20240101, 20240102),
            (2, 2, "", "+1 555", 3, "X", "Y", None, 5, None, None, "20*30", None, None,
             20240101, None)]
    cd = spark.createDataFrame(rows, "courier_delivery_id bigint, courier_id bigint, "
                               "courier_name string, courier_phone string, location_id int, "
                               "city_name string, region_name string, country_name string, "
                               "parcel_id bigint, parcel_description string, "
                               "parcel_weight double, parcel_size string, "
                               "delivery_time_minutes int, improvement_minutes int, "
                               "recive_date_id int, issue_date_id int")
    path = tempfile.mkdtemp(prefix="csv-test-") + "/cd"
    csv_extract.write_csv(cd, path)
    back = {r["courier_delivery_id"]: r for r in
            csv_extract.read_csv(spark, path, cd.columns).collect()}
    assert back[1]["courier_name"] == 'Anna "A", Ko'
    assert back[1]["city_name"] == "Lviv\nCentre" and back[1]["region_name"] == " North "
    assert back[1]["country_name"] == "Україна"
    assert back[1]["parcel_size"] == 12.0 and back[1]["parcel_weight"] == 2.5
    assert back[1]["delivery_time_minutes"] == 10.0
    assert back[2]["courier_name"] is None and back[2]["parcel_size"] is None
    assert back[2]["issue_date_id"] is None


def test_full_cycle_resumes_after_a_stop(spark):
    import datetime as dt

    from parcelsight.sources.store import new_stamp
    root = data_dir("sf0.001")
    store = Store(spark, root)
    jobs.run_all_analyses(spark, root)          # results a resumed cycle can build on
    cycle = new_stamp()
    # A cycle that stopped after its first two stages.
    store.commit("stage", "extract", cycle, cycle, 11, 0)
    store.commit("stage", "analyses", cycle, cycle, 22, 0)
    out = {r["stage"]: r for r in runs.full_cycle(spark, root, dt.date(2025, 12, 15)).collect()}
    assert out["extract"]["rows"] == 11 and out["analyses"]["rows"] == 22
    assert out["science"]["succeeded"] and out["reports"]["succeeded"]
    done = (store.commits().where((F.col("kind") == "stage") &
                                  (F.col("analysis_type") == cycle)).count())
    assert done == 4


@pytest.fixture(scope="module")
def empty_warehouse(spark):
    """A warehouse whose two fact tables have no rows (dimensions as given)."""
    from parcelsight.sources.warehouse import SCHEMAS, read_table
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="empty-warehouse-")
    for name in SCHEMAS:
        df = read_table(spark, src, name)
        if name.endswith("_fact"):
            df = df.limit(0)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_empty_input_behaviour(spark, empty_warehouse):
    root = empty_warehouse
    stats = jobs.courier_general_stats(spark, root).collect()
    assert len(stats) == 1 and stats[0]["total_deliveries"] == 0
    assert stats[0]["avg_delivery_time"] is None
    dept = jobs.dept_general_stats(spark, root).first()
    assert dept["total_records"] == 0 and dept["total_deliveries"] == 0
    assert jobs.dept_period_comparison(spark, root).count() == 0
    assert jobs.courier_time_percentiles(spark, root).count() == 0
    assert jobs.series_courier_hist(spark, root).count() == 0
    valid = {r["extract"]: r for r in jobs.snapshot_validate(spark, root).collect()}
    assert valid["courier_delivery"]["records"] == 0
    assert not valid["courier_delivery"]["is_valid"]
    assert jobs.courier_analysis_run(spark, root).count() == 0
    summary = {r["analysis"]: r for r in jobs.run_all_analyses(spark, root).collect()}
    assert not any(r["succeeded"] for r in summary.values())
    assert jobs.eff_recommendations(spark, root).count() == 0


def test_export_latest_results_as_json(spark):
    root = data_dir("sf0.001")
    jobs.courier_analysis_run(spark, root)
    out = tempfile.mkdtemp(prefix="export-test-") + "/results"
    written = {r["result"]: r["rows"] for r in
               runs.export_latest_results(spark, root, out,
                                          names=["courier_by_region",
                                                 "courier_general_stats"]).collect()}
    assert written["courier_by_region"] == jobs.courier_by_region(spark, root).count()
    assert written["courier_general_stats"] == 1


def test_rows_that_join_a_loaded_batch_are_not_lost(spark, tmp_path):
    facts = spark.read.parquet(f"{data_dir('sf0.001')}/courier_delivery_fact.parquet")
    source = facts.withColumn("batch", F.year("loaded_at"))
    target, log = str(tmp_path / "table"), str(tmp_path / "log")

    def load(rows):
        return incremental.load_in_batches(
            spark, rows, "batch", target,
            lambda s, t, b: incremental.insert_new(s, t, b, "courier_delivery_id"), log)

    load(source.where("loaded_at < '2025-06-01'"))
    assert load(source) and load(source) == []
    found = incremental.read_target(spark, target, ["courier_delivery_id"])
    assert found.count() == facts.select("courier_delivery_id").distinct().count()


def test_restated_keys_of_a_loaded_batch_are_not_lost(spark, tmp_path):
    facts = spark.read.parquet(f"{data_dir('sf0.001')}/delivery_periodic_fact.parquet")
    source = facts.withColumn("batch", F.year("loaded_at"))
    for rows in (source.where("loaded_at < '2025-06-01'"), source):
        incremental.load_in_batches(
            spark, rows, "batch", str(tmp_path / "table"),
            lambda s, t, b: incremental.upsert_latest(s, t, b, jobs.PERIODIC_KEY, ["loaded_at", "delivery_id"]),
            str(tmp_path / "log"))
    found = incremental.read_target(spark, str(tmp_path / "table"), jobs.PERIODIC_KEY + ["delivery_id"])
    latest = facts.groupBy(*jobs.PERIODIC_KEY).agg(F.max_by("delivery_id", F.struct("loaded_at", "delivery_id")).alias("delivery_id"))
    assert sorted(map(str, found.collect())) == sorted(map(str, latest.collect()))


def test_a_stopped_upsert_changes_nothing_and_other_months_keep_their_files(spark, tmp_path, monkeypatch):
    target, month = str(tmp_path / "table"), F.col("month")
    batch = lambda *rows: spark.createDataFrame(rows, "month int, id int, at int, n int")
    upsert = lambda b: incremental.upsert_latest(spark, target, b, ["month", "id"], ["at"], month)
    present = lambda: sorted(map(tuple, incremental.read_target(spark, target, ["month", "id", "n"]).collect()))
    upsert(batch((1, 1, 0, 10), (1, 2, 0, 20), (2, 1, 0, 30)))
    files = set((tmp_path / "table").glob("_bucket=1/**/*.parquet"))

    with monkeypatch.context() as stopped:  # as if the load ended before it published its versions
        stopped.setattr(incremental, "_versions_path", lambda target: "/dev/null/none")
        with pytest.raises(Exception):
            upsert(batch((2, 1, 1, 31)))
    assert present() == [(1, 1, 10), (1, 2, 20), (2, 1, 30)]

    upsert(batch((2, 1, 1, 31), (2, 5, 0, 50)))
    assert present() == [(1, 1, 10), (1, 2, 20), (2, 1, 31), (2, 5, 50)]
    assert set((tmp_path / "table").glob("_bucket=1/**/*.parquet")) == files


def test_a_read_error_stops_the_load(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part-0.parquet").write_text("not a Parquet file")  # corrupted for the test
    batch = spark.range(3).withColumnRenamed("id", "key")
    with pytest.raises(Exception):
        incremental.insert_new(spark, str(tmp_path / "table"), batch, "key")


@pytest.fixture()
def fresh_root(tmp_path):
    """The small warehouse under a path for which nothing is stored yet."""
    (tmp_path / "warehouse").symlink_to(data_dir("sf0.001"))
    return str(tmp_path / "warehouse")


def test_validation_reads_the_stored_snapshots(spark, fresh_root):
    missing = runs.validate_extracts(spark, fresh_root).collect()
    assert [(r["records"], r["is_valid"]) for r in missing] == [(0, False)] * 2
    whole = runs.extract(spark, fresh_root, runs.COURIER_EXTRACT)
    Store(spark, fresh_root).write_snapshot(runs.COURIER_EXTRACT, whole.drop(whole.columns[-1]))
    found = {r["extract"]: r for r in jobs.snapshot_validate(spark, fresh_root).collect()}
    assert found["courier_delivery"]["columns"] == 15 and not found["courier_delivery"]["is_valid"]
    assert found["delivery_periodic"]["is_valid"]


def test_reports_run_the_analyses_they_need(spark, fresh_root):
    tables = jobs.report_build_run(spark, fresh_root).collect()
    assert len(tables) == 9 and all(r["rows"] is not None for r in tables)


def test_recommendations_read_the_stored_transports_and_seasons(spark, sf, monkeypatch):
    calls = []
    for name in ("transport_efficiency", "seasonal"):
        build = getattr(efficiency, name)
        monkeypatch.setattr(efficiency, name, lambda dp, build=build, name=name: calls.append(name) or build(dp))
    results = runs._science_results(extracts.delivery_periodic(Warehouse(spark, sf)))
    rows = [results[name]().count() for name in ("eff_transport", "eff_seasonal", "eff_recommendations")]
    assert all(rows) and calls == ["transport_efficiency", "seasonal"]
