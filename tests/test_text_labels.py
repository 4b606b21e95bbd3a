"""Codes of text columns, and sums taken before joins."""

from __future__ import annotations

import re

from pyspark.ml.feature import VectorAssembler
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from parcelsight import jobs
from parcelsight.operators import department, labels, periodic
from parcelsight.functions.measures import totals
from parcelsight.plans import forecasting
from parcelsight.sources.store import Store
from tests.test_edge_cases import DP_SCHEMA, dp_row


def text_rows(spark, types):
    other = [c for c in labels.ALL_TEXT_COLUMNS if c != "department_type"]
    rows = spark.createDataFrame([(i, 1, 1, t, new) for i, (t, new) in enumerate(types)],
                                 "department_id long, parcel_type_id int, transport_body_type_id int, department_type string, new boolean")
    return rows.select("*", *[F.lit("same").alias(c) for c in other])


def test_codes_survive_saving_and_unseen_labels_get_zero(spark, tmp_path):
    rows = text_rows(spark, [("b", False), ("a", False), ("B", False), (None, False), ("zz", True), ("b", True), ("b ", True)])
    codes = labels.with_codes(labels.label_counts(rows, F.col("new")))
    store = Store(spark, "anywhere", str(tmp_path))
    model = Pipeline(stages=[VectorAssembler(inputCols=["department_type"], outputCol="v")]).fit(labels.encoded(rows, codes))
    forecasting.save_text_model(store, model, codes)
    model, saved = forecasting.load_text_model(store)
    found = {r["department_id"]: r["v"][0] for r in model.transform(labels.encoded(rows, saved)).collect()}
    # Code-point order: "B", "a", "b", "nan".
    assert found == {0: 2, 1: 1, 2: 0, 3: 3, 4: 0, 5: 2, 6: 0}


def test_codes_do_not_depend_on_partitions(spark):
    rows = text_rows(spark, [(f"type {i}", False) for i in range(500)])
    codes = labels.with_codes(labels.label_counts(rows.repartition(7), F.col("new")).repartition(5))
    found = [r["label"] for r in codes.where("column_name = 'department_type'").orderBy("code").collect()]
    assert found == sorted(found) and len(found) == 500


def test_summed_rows_give_the_same_figures(spark):
    rows = spark.createDataFrame([dp_row(i, count=None if i % 5 == 0 else i) for i in range(40)] + [dp_row(90, dept=2)], DP_SCHEMA)
    summed = totals(rows)
    assert summed.count() == 2
    kept = [c for c in rows.columns if c not in summed.columns]
    attributes = rows.groupBy("department_id").agg(*[F.first(c).alias(c) for c in kept])
    prepared = periodic.prepare(rows), periodic.prepare_totals(summed.join(attributes, "department_id"))
    for figures in (department.period_workload, department.trends, department.city_by_period, department.general_stats):
        single, total = (sorted(map(repr, figures(p).collect())) for p in prepared)
        assert single == total


def test_departments_are_joined_after_summing(spark, sf):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.dept_trends, jobs.dept_type_by_period, jobs.transport_trends, jobs.eff_dept_performance):
            plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
            # Below the exchange that brings facts to their department, rows are summed.
            exchanges = re.split(r"Exchange hashpartitioning\(department_id#\w+, ", plan)[1:]
            facts = [part for part in exchanges if "delivery_periodic_fact" in part]
            assert facts and all("HashAggregate" in part.split("delivery_periodic_fact")[0] for part in facts), job.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
