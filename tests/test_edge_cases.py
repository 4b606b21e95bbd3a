"""Hand-made frames for the rules that the warehouse data rarely exercises:
rounding of half-way values, one-row groups, null keys, text sizes, invalid
dates, single periods, equal quartiles, ties and histograms."""

from __future__ import annotations

import pytest

from parcelsight.functions.columns import plain_number, r2
from parcelsight.operators import common, courier, department, efficiency, periodic
from parcelsight.sources.extracts import COURIER_DELIVERY_COLUMNS, DELIVERY_PERIODIC_COLUMNS

CD_SCHEMA = ("courier_delivery_id bigint, courier_id bigint, courier_name string, "
             "courier_phone string, location_id int, city_name string, region_name string, "
             "country_name string, parcel_id bigint, parcel_description string, "
             "parcel_weight double, parcel_size string, delivery_time_minutes int, "
             "improvement_minutes int, recive_date_id int, issue_date_id int")

DP_SCHEMA = ("delivery_id bigint, department_id bigint, department_number string, "
             "department_address string, department_type string, department_city string, "
             "department_region string, department_country string, parcel_type_id int, "
             "parcel_type_name string, parcel_max_size string, parcel_max_weight double, "
             "transport_body_type_id int, transport_type_name string, start_period_id int, "
             "start_year int, start_month int, start_day int, end_period_id int, end_year int, "
             "end_month int, end_day int, deliveries_count bigint, processing_time_hours double, "
             "deliveries_share_percentage double")


def cd_row(i, courier_id=1, name="Ann", region="North", city="Ash", weight=1.0, size="2",
           minutes=10, improvement=1, issue=20240105):
    return (i, courier_id, name, None, 1, city, region, "Land", 100 + i, "box", weight, size,
            minutes, improvement, 20240101, issue)


def dp_row(i, dept=1, number="No. 1", dtype="Local Branch", year=2024, month=1, day=1,
           end=(2024, 1, 31), count=10, hours=2.0, share=1.0, ptype=1, transport=1,
           region="North", city="Ash"):
    return (i, dept, number, None, dtype, city, region, None, ptype, "Small", "20*20*20", 5.0,
            transport, "Truck", 0, year, month, day, 0, end[0], end[1], end[2], count, hours,
            share)


def test_half_to_even_rounding(spark):
    df = spark.createDataFrame([(4.125,), (0.285,), (-0.125,), (1.005,)], "x double")
    got = [r[0] for r in df.select(r2("x")).collect()]
    # Half-way cases go to the even neighbour; binary values just below stay below.
    assert got == [4.12, 0.28, -0.12, 1.0]


def test_plain_number_parsing(spark):
    values = [" 12.5 ", "20*30", "30x20x15", "n/a", "", None, "7", "-3.", ".25", "1e3",
              "NaN", "Infinity"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(plain_number("s")).collect()]
    assert got == [12.5, None, None, None, None, None, 7.0, -3.0, 0.25, None, None, None]


def test_courier_performance_edge_rows(spark):
    rows = [cd_row(1, courier_id=1, minutes=10, size="20*30"),
            cd_row(2, courier_id=2, minutes=None, size=" 4 ", weight=None),
            cd_row(3, courier_id=2, minutes=30, size="x"),
            cd_row(4, courier_id=3, name=None)]
    perf = {r["courier_id"]: r for r in
            courier.courier_performance(spark.createDataFrame(rows, CD_SCHEMA)).collect()}
    assert set(perf) == {1, 2}                         # null name left out
    assert perf[1]["std_delivery_time"] == 0.0         # one row: std 0
    assert perf[1]["avg_parcel_size"] == 0.0           # text size coerces to 0
    assert perf[2]["avg_delivery_time"] == 15.0        # null minutes count as 0
    assert perf[2]["avg_parcel_size"] == 2.0
    assert perf[2]["avg_parcel_weight"] == 0.5
    assert perf[2]["median_delivery_time"] == 15.0
    expected = round(0.3 * 2 + 0.4 * 100 / 16.0 + 0.3 * 2, 2)
    assert perf[2]["efficiency_score"] == pytest.approx(expected)


def test_top_performers_ties_and_null_scores(spark):
    perf = spark.createDataFrame(
        [(3, "C", 5.0), (1, "A", 5.0), (2, "B", None), (4, "D", 7.0)],
        "courier_id bigint, courier_name string, efficiency_score double")
    got = [(r["rank"], r["courier_id"]) for r in
           courier.top_performers(perf, k=3).orderBy("rank").collect()]
    assert got == [(1, 4), (2, 1), (3, 3)]


def test_prepared_dates_and_fallback(spark):
    rows = [dp_row(1, end=(2024, 1, 31)), dp_row(2, month=2, day=10, end=(2024, 2, 5)),
            dp_row(3, month=2, day=30, end=(2024, 3, 1)), dp_row(4, count=None, hours=None)]
    got = {r["delivery_id"]: r for r in
           periodic.prepare(spark.createDataFrame(rows, DP_SCHEMA)).collect()}
    assert got[1]["period"] == "2024-01" and got[1]["period_duration_days"] == 31
    assert got[2]["period_duration_days"] == -4        # ends before it starts
    assert got[3]["period_duration_days"] == 30        # 30 February: no date → 30
    assert got[4]["deliveries_count"] == 0 and got[4]["processing_time_hours"] == 0.0


def test_single_period_has_no_changes(spark):
    dp = periodic.prepare(spark.createDataFrame([dp_row(1), dp_row(2, dept=2)], DP_SCHEMA))
    assert department.period_comparison(department.period_summary(dp)).count() == 0


def test_workload_zero_day_period_and_null_type(spark):
    rows = [dp_row(1, day=31, end=(2024, 1, 30), count=8),   # period_days 0 → taken as 1
            dp_row(2, dept=2, dtype=None)]
    w = department.period_workload(periodic.prepare(spark.createDataFrame(rows, DP_SCHEMA)))
    got = w.collect()
    assert len(got) == 1 and got[0]["period_days"] == 0
    assert got[0]["deliveries_per_day"] == 8.0


def test_equal_quartiles_leave_average_empty(spark):
    perf = spark.createDataFrame([(i, 1.0) for i in range(8)] + [(9, None)],
                                 "department_id bigint, efficiency_score double")
    cats = {r["department_id"]: r["performance_category"]
            for r in efficiency.dept_category(perf).collect()}
    assert cats[9] is None
    assert set(v for k, v in cats.items() if k != 9) == {"Needs_Improvement"}


def test_histogram_rules(spark):
    same = spark.createDataFrame([(3.0,)] * 10, "v double")
    h = common.histogram(same, "v", 15, "n", "m").orderBy("bin").collect()
    assert [r["n"] for r in h] == [0, 0, 0, 0, 0, 10, 0, 0, 0, 0]
    assert (h[0]["lower"], h[-1]["upper"]) == (2.5, 3.5)
    one = spark.createDataFrame([(3.0,)], "v double")
    assert common.histogram(one, "v", 15, "n", "m").count() == 0
    spread = spark.createDataFrame([(float(i),) for i in range(40)], "v double")
    h = common.histogram(spread, "v", 15, "n", "m").orderBy("bin").collect()
    assert len(h) == 15 and sum(r["n"] for r in h) == 40
    assert h[-1]["upper"] == 39.0 and h[0]["lower"] == 0.0


def test_top_k_per_group_is_a_group_limit(spark):
    df = spark.createDataFrame([("p", i, float(i % 3)) for i in range(10)],
                               "period string, id bigint, score double")
    got = common.top_k_per_group(df, "period", "score", ["id"], 3).orderBy("rank").collect()
    assert [(r["rank"], r["id"]) for r in got] == [(1, 2), (2, 5), (3, 8)]


def test_extract_columns_are_published_in_order():
    assert len(COURIER_DELIVERY_COLUMNS) == 16 and len(DELIVERY_PERIODIC_COLUMNS) == 25


def test_seasons_absent_when_empty(spark):
    dp = spark.createDataFrame([dp_row(1, month=7), dp_row(2, month=8)], DP_SCHEMA)
    got = efficiency.seasonal(dp).collect()
    assert [(r["season"], r["months_included"]) for r in got] == [("Summer", [6, 7, 8])]
    assert got[0]["total_deliveries"] == 20


def test_plan_prunes_columns_and_broadcasts_dimensions(spark, sf):
    from parcelsight import jobs
    plan = jobs.courier_by_region(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "loaded_at" not in plan                     # unused fact column never read
    assert "PushedFilters" in plan


@pytest.mark.parametrize("job", ["dept_period_workload", "courier_performance",
                                 "proc_period_parcel", "transport_period_usage",
                                 "eff_dept_performance", "forecast_features"])
def test_results_do_not_depend_on_partitioning(spark, sf, job):
    from parcelsight import jobs
    run = getattr(jobs, job)
    base = sorted(run(spark, sf).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = sorted(run(spark, sf).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert base == again


def test_shuffle_join_path_matches_broadcast_path(spark, sf):
    """Growing dimensions may be too large to broadcast; the shuffle join with
    adaptive skew splitting (one courier carries a large share of rows) must
    give the same result."""
    from parcelsight import jobs
    broadcast = sorted(jobs.courier_performance(spark, sf).collect())
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = jobs.courier_performance(spark, sf)
        shuffled = sorted(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert shuffled == broadcast


def test_hot_key_is_combined_before_the_shuffle(spark):
    from parcelsight.operators import courier as courier_ops
    rows = [cd_row(i, courier_id=1 if i % 3 == 0 else i + 10) for i in range(3000)]
    perf = courier_ops.courier_performance(spark.createDataFrame(rows, CD_SCHEMA))
    plan = perf._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan              # map-side combine before the exchange
    hot = perf.where("courier_id = 1").first()
    assert hot["total_deliveries"] == 1000


def test_top_k_per_period_limits_before_the_shuffle(spark, sf):
    from parcelsight import jobs
    plan = jobs.dept_top_busy(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    plan = jobs.courier_top_performers(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_command_line_runner_lists_jobs():
    from parcelsight.__main__ import available_jobs
    names = available_jobs()
    assert "courier_top_performers" in names and "full_cycle_run" in names
    assert not any(n.startswith("_") for n in names)


def test_distinct_deliveries_keeps_each_id_once(spark):
    import datetime as dt

    from parcelsight.streaming.deliveries import distinct_deliveries
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, t0), (1, t0), (2, t0 + dt.timedelta(days=3)), (2, t0 + dt.timedelta(days=3))]
    facts = spark.createDataFrame(rows, "courier_delivery_id bigint, loaded_at timestamp_ntz")
    got = sorted(r[0] for r in distinct_deliveries(facts).collect())
    assert got == [1, 2]


def test_tables_may_be_folders(spark, sf):
    import tempfile

    from parcelsight.sources.warehouse import read_table
    folder = tempfile.mkdtemp(prefix="warehouse-test-")
    read_table(spark, sf, "transport_body_dim").write.parquet(f"{folder}/transport_body_dim")
    assert read_table(spark, folder, "transport_body_dim").count() == \
        read_table(spark, sf, "transport_body_dim").count()


def test_courier_headlines_count_each_courier_and_place_once(spark):
    rows = [(1, "A", "N", 10, 1), (1, "B", "N", 20, None), (1, "B", "N", None, 3), (2, "B", "S", 30, 0), (None, None, None, 40, 0)]
    deliveries = spark.createDataFrame(
        rows, "courier_id long, city_name string, region_name string, delivery_time_minutes int, improvement_minutes int"
    ).selectExpr("*", "1.5D AS parcel_weight", "2.0D AS parcel_size")
    assert tuple(courier.general_stats(deliveries).first()) == (2, 5, 20.0, 2, 2, 0.8)
    assert tuple(courier.general_stats(deliveries.limit(0)).first()) == (0, 0, None, 0, 0, None)


def test_restated_periods_replace_earlier_rows_in_the_stream(spark, tmp_path):
    import datetime as dt

    from parcelsight.sources.warehouse import SCHEMAS
    from parcelsight.streaming import deliveries

    def land(name, rows):  # department, period, parcel type, transport, load day, id, deliveries
        names = ["department_id", "start_period_id", "parcel_type_id", "transport_body_type_id", "loaded_at", "delivery_id", "deliveries_count"]
        schema = SCHEMAS["delivery_periodic_fact"]
        values = [dict(zip(names, (*r[:4], dt.datetime(2024, 1, r[4]), *r[5:]))) for r in rows]
        spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema).coalesce(1).write.parquet(
            f"{tmp_path}/landing/{name}")
        deliveries.start_period_current_totals(
            spark, f"{tmp_path}/landing/*/*.parquet", f"{tmp_path}/log", f"{tmp_path}/state").awaitTermination()
        return {(r[0], r[1]): (r[2], r[3]) for r in deliveries.period_current_totals(spark, f"{tmp_path}/log").collect()}

    assert land("a", [(1, 20240101, 1, 1, 5, 10, 7), (1, 20240101, 2, 1, 5, 11, 3), (None, 20240101, None, 1, 5, 12, 4)]) == {
        (1, 20240101): (10, 2), (None, 20240101): (4, 1)}
    # Loaded the same day with a larger id: replaces.  Loaded earlier: does not.  A null count is zero.
    assert land("b", [(1, 20240101, 1, 1, 5, 13, 9), (1, 20240101, 2, 1, 4, 99, 50), (None, 20240101, None, 1, 6, 1, None)]) == {
        (1, 20240101): (12, 2), (None, 20240101): (0, 1)}
