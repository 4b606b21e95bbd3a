"""Moves between departments against single deliveries in plain loops."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from parcelsight import jobs
from parcelsight.operators import rebalancing


def test_moves_equal_single_deliveries(spark):
    draw = random.Random(6)
    departments = [(d, draw.choice([1, 2]), draw.choice([None, "Local Branch", "Main Office"])) for d in range(40)]
    loads = [(d, m, draw.choice([0, 3, 7, draw.randint(0, 200)])) for d in range(42) for m in (202401, 202402) if draw.random() < 0.9]
    place, groups = {d: (where, kind) for d, where, kind in departments}, defaultdict(dict)
    for d, m, n in loads:
        if d in place:
            groups[m, *place[d]][d] = n
    expected = Counter()
    for (m, *_), members in groups.items():
        share, rest = divmod(sum(members.values()), len(members))
        surplus, missing = [], []
        for i, d in enumerate(sorted(members)):
            over = members[d] - share - (i < rest)
            surplus += [d] * over
            missing += [d] * -over
        assert len(surplus) == len(missing)
        expected.update((m, giver, taker) for giver, taker in zip(surplus, missing))
    found = rebalancing.moves(spark.createDataFrame(loads, "department_id long, month int, load long"), spark.createDataFrame(
        departments, "department_id long, department_location_id int, department_type string")).collect()
    assert {tuple(r)[:3]: r["deliveries"] for r in found} == expected and len(found) == len(expected)


def test_every_month_of_a_warehouse_can_be_planned(spark, sf):
    moves = jobs.dept_rebalancing_run(spark, sf)
    assert [c for c, _ in moves.dtypes] == ["month", "from_department_id", "to_department_id", "deliveries"]
    assert moves.where("deliveries <= 0 OR from_department_id = to_department_id").count() == 0 and moves.count() > 0
