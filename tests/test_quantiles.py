"""Exact percentiles against numpy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from parcelsight.operators.quantiles import group_percentiles

POINTS = {"low": 0.0, "quarter": 0.25, "middle": 0.5, "most": 0.9, "all": 1.0}


@pytest.mark.parametrize("spread", [1e-6, 1.0, 1e9])
def test_percentiles_equal_numpy(spark, spread):
    draw = random.Random(1)
    rows = [(draw.choice("aaab"), draw.choice([1, 2, 3]), draw.gauss(0, 1) * spread) for _ in range(4000)]
    rows += [("c", 1, 5.0), ("d", 1, None), ("e", 1, -2.0), ("e", 1, -1.0)] + [("f", 1, 7.5)] * 9
    table = spark.createDataFrame(rows, "k string, m int, v double").repartition(5)
    for keys in (["k", "m"], []):
        groups = {}
        for k, m, v in rows:
            if v is not None:
                groups.setdefault((k, m) if keys else (), []).append(v)
        found = {tuple(r[k] for k in keys): r for r in group_percentiles(table, keys, "v", POINTS).collect()}
        assert found.keys() == groups.keys()
        for key, values in groups.items():
            assert [found[key][name] for name in POINTS] == pytest.approx(list(np.quantile(values, list(POINTS.values()))))


def test_no_values_give_no_group(spark):
    assert group_percentiles(spark.createDataFrame([(None,)], "v double"), [], "v", POINTS).first()["middle"] is None
