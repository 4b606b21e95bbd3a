"""Result files: every value comes back, and damaged files are set aside."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelsight.sources.result_files import read_result_files, write_result_file

ROWS = [("2024-01", 1, "007", 0.1 + 0.2, None), ("2024-01", 2, 'quote " \\ {"a": {', -1e-300, 5),
        ("2024-02", 1, "", 12345678.9, 1 << 40), ("2024-02", 2, None, None, 0)]
SCHEMA = "period string, rank int, name string, score double, total long"


def put_together(values):
    rows = defaultdict(dict)
    for v in values:
        rows[v["result"], v["entry"]][v["metric"]] = v["label"] if v["number"] is None else v["number"]
    return rows


@pytest.mark.parametrize("kind", [{}, {"per": "period"}, {"one_row": True}], ids=["table", "lists", "statistics"])
def test_results_come_back_unchanged(spark, tmp_path, kind):
    rows = ROWS[1:2] if "one_row" in kind else ROWS
    write_result_file(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/r", "some_result", "now", **kind)
    files = list(tmp_path.glob("r/part-*"))
    assert len(files) == 1 and json.loads(files[0].read_text())["analysis_type"] == "some_result"
    values, faults = read_result_files(spark, f"{tmp_path}/r")
    found = put_together(values.collect())
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    assert sorted(map(repr, found.values())) == sorted(repr(dict(zip(names, (float(x) if type(x) is int else x for x in row)))) for row in rows)
    assert {result for result, _ in found} == {"some_result"} and faults.count() == 0


def test_empty_results_and_damaged_files(spark, tmp_path):
    write_result_file(spark.createDataFrame([], SCHEMA), f"{tmp_path}/empty", "nothing", "now")
    write_result_file(spark.createDataFrame(ROWS, SCHEMA), f"{tmp_path}/good", "good", "now")
    whole = next(tmp_path.glob("good/part-*")).read_text()
    # Damaged on purpose for this test.
    damaged = {"half": whole[:len(whole) // 2], "no_data": '{"analysis_type": "x", "analysis_timestamp": "now"}',
               "no_object": '{"analysis_type": "x", "data": 3}', "blank": "{}"}
    for name, text in damaged.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "file.json").write_text(text)
    values, faults = read_result_files(spark, f"{tmp_path}/*")
    assert {r["result"] for r in values.collect()} == {"good"} and values.count() == len(ROWS) * 5
    assert {r["file"].split("/")[-2]: r["fault"] for r in faults.collect()} == {
        "half": "no valid JSON", "no_data": "no data", "no_object": "data is no object", "blank": "no analysis_type"}


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    rows = [(f"2024-{i:05}", i, f"name {i}", i / 7, i) for i in range(3000)]
    write_result_file(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/r", "large", "now")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "32k")
    try:
        values, faults = read_result_files(spark, f"{tmp_path}/r")
        parts = values.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in parts) == 15_000 and len(parts) > 4 and faults.count() == 0
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
