"""Cleaned master data and the quarantine of dropped fact rows."""

from __future__ import annotations

from parcelsight import jobs
from parcelsight.plans import upkeep
from parcelsight.sources import extracts
from parcelsight.sources.warehouse import Warehouse
from tests.conftest import data_dir


def test_cleaning_rules(spark):
    # Invented names, numbers and types.
    couriers = spark.createDataFrame([(1, " Ann  B\tC "), (2, "ANN"), (3, " \n"), (4, None)], "courier_id long, full_name string")
    found = {r["id"]: r["new_value"] for r in upkeep.changed_values(couriers, "courier_dim").collect()}
    assert found == {1: "Ann B C", 3: None}
    offices = spark.createDataFrame(
        [(1, "00123", "local branch "), (2, "#123 ", "Local Branch"), (3, "000", None), (4, "No. 7", "MAIN  office"), (5, " x ", "")],
        "department_id long, number string, department_type string")
    found = {(r["id"], r["column_name"]): r["new_value"] for r in upkeep.changed_values(offices, "department_dim").collect()}
    assert found == {(1, "number"): "No. 123", (2, "number"): "No. 123", (3, "number"): "No. 0", (5, "number"): "x",
                     (1, "department_type"): "Local Branch", (4, "department_type"): "Main Office", (5, "department_type"): None}
    again = upkeep.changed_values(upkeep.cleaned(offices, "department_dim"), "department_dim")
    assert again.count() == 0


def test_cleanup_lists_changes(spark):
    rows = jobs.master_data_cleanup_run(spark, data_dir("sf0.001"))
    assert rows.columns == ["table_name", "id", "column_name", "old_value", "new_value"] and rows.count() > 0


def test_rows_that_are_not_dropped_are_the_extract(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    for table, extract in (("courier_delivery_fact", extracts.courier_delivery),
                           ("delivery_periodic_fact", extracts.delivery_periodic)):
        assert upkeep.audited(wh, table).where("not failed.dropped").count() == extract(wh).count()
