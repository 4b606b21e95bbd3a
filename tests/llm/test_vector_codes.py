"""Vector codes against exact arithmetic in plain loops."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from parcelsight.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector int, error string, of_label string"


def vectors(count, width=16):
    draw = random.Random(7)
    near = [[draw.gauss(0, 0.1) for _ in range(width)] for _ in range(30)]
    rows = [(3 * i + 1, [float(np.float32(x + draw.gauss(0, 0.03))) for x in draw.choice(near)], draw.choice([None, 1, 2, 2, 2]))
            for i in range(count)]
    draw.shuffle(rows)
    return rows


def expected_rows(rows, parts=8, entries=16, rounds=6):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(
        x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (row[0] is None, row[0] or 0, np.array(row[1], "<i4").tobytes()))
    width = -(-max(len(v) for _, v, _ in kept) // parts)
    cut = [[tuple((v + [0] * (width * parts - len(v)))[p * width:(p + 1) * width]) for p in range(parts)] for _, v, _ in kept]
    books = [[row[p] for row in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min(range(len(books[p])), key=lambda e: (distance(part, books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for row in cut:
                members[nearest(p, row[p])].append(row[p])
            books[p] = [tuple(sum(x) // len(members[e]) for x in zip(*members[e])) if members[e] else old
                        for e, old in enumerate(books[p])]
    found, errors = [], defaultdict(int)
    for (i, _, label), row in zip(kept, cut):
        codes = [nearest(p, row[p]) for p in range(parts)]
        error = sum(distance(row[p], books[p][e]) for p, e in enumerate(codes))
        errors[label] += error
        found.append((i, "".join(f"{e:02x}" for e in codes), error, label))
    return sorted((str(i), code, error, errors[label]) for i, code, error, label in found), books


ODD = [(2, None, 1), (5, [0.1] * 15 + [None], 1), (8, [float("nan")] * 16, 1), (11, [float("inf")] + [0.0] * 15, None),
       (14, [0.25] * 9, 2), (None, [0.5] * 16, None), (1, [-0.125] * 16, 1), (1, [-0.125] * 16, 1), (20, [], None)]


@pytest.mark.parametrize("rows", [vectors(600) + ODD, vectors(5), vectors(300, 64)], ids=["odd rows", "few rows", "wide"])
def test_codes_equal_exact_arithmetic(spark, rows):
    table = spark.createDataFrame([(*row, "c", 1, "e", "o") for row in rows], SCHEMA)
    found = vector_codes.compressed(table.repartition(3)).collect()
    expected, books = expected_rows(rows)
    assert sorted((str(r["vec_id"]), r["code"], r["error"], r["label_error"]) for r in found) == expected
    assert {r["codebooks_sha256"] for r in found} == {vector_codes.codebook_digest(np.array(books))}


def test_remembered_cells_never_lose_the_nearest_entry(monkeypatch):
    monkeypatch.setattr(vector_codes, "MEMO_CELLS", 50)
    draw = np.random.default_rng(3)
    book = vector_codes.Codebook(draw.integers(-900, 900, (16, 4)))
    for spread in (30, 900, 4000):
        points = draw.integers(-spread, spread, (3000, 4))
        distances = ((points[:, None] - book.entries) ** 2).sum(2)
        entry, least = book.nearest(points)
        assert (entry == distances.argmin(1)).all() and (least == distances.min(1)).all()
    # With one hash for all cells, every entry is compared.
    book.factors[:] = 0
    book.cells.clear()
    assert (book.nearest(points)[0] == distances.argmin(1)).all()


def test_very_large_components_do_not_overflow(spark):
    rows = [(i, [x] * 8, 0) for i, x in enumerate([1e30, -1e30, 0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = vector_codes.compressed(table).collect()
    assert sorted(r["code"] for r in found) == [f"0{i}" * 8 for i in range(4)] and {r["error"] for r in found} == {0}


def test_empty_tables(spark):
    for rows in ([], [(1, None, 1)]):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        assert vector_codes.compressed(table).count() == 0
