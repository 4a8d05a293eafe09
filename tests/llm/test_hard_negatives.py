"""Mined negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.llm import hard_negatives
from shelfwise.llm.best import Leaders

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score long"


def expected(rows: list[tuple], chosen) -> list[tuple]:
    held = []
    for i, x, label, *_ in rows:
        if i is not None and label is not None and x is not None and all(v is not None and np.isfinite(v) for v in x):
            held.append((i, label, np.array([np.floor(256 * float(np.float32(v))) for v in x] + [0] * (8 - len(x)))))
    out = []
    for a, label, x in held:
        scored = sorted((-int(x @ y), i, other) for i, other, y in held if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5] if chosen(a) else ():
            close = [(i, -s) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(close[:5], 1)]
    return sorted(out)


@pytest.fixture
def rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(12, size=700)] + rng.normal(size=(700, 8)) * rng.choice([0, 0.05, 0.5], size=(700, 1))
    found = [(i, v.tolist(), i % 4, 1, 2) for i, v in enumerate(vectors)]
    # A vector that a third of all rows share, and rows that can't take part.
    found += [(1000 + i, vectors[5].tolist(), i % 5, 1, 2) for i in range(350)]
    return found + [
        (None, [1.0] * 8, 1, 1, 2), (2000, None, 1, 1, 2), (2010, [1.0] * 8, None, 1, 2), (2020, [None] + [1.0] * 7, 1, 1, 2),
        (2030, [float("nan")] * 8, 1, 1, 2), (2040, [float("inf")] * 8, 1, 1, 2), (2050, [], 1, 1, 2), (2060, [2.0, 1.0], 2, 1, 2),
    ]


@pytest.mark.parametrize(("leaf", "sent"), [(4, 10), (128, 1 << 14)])
def test_mined_rows(spark, monkeypatch, rows, leaf, sent):
    monkeypatch.setattr(hard_negatives, "SENT", sent)
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_negatives(table, table.vec_id % 10 == 0 if sent > 10 else table.vec_id % 50 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda a: a % (10 if sent > 10 else 50) == 0)


def test_boxes_are_skipped():
    """Of well separated clusters, a query opens only the leaves of its own."""
    rng = np.random.default_rng(5)
    centres = 1000 * np.eye(16)[rng.integers(16, size=8192)]
    tree = hard_negatives.BoxTree(np.arange(8192), np.zeros(8192, int), np.floor(centres + rng.normal(size=(8192, 16))))
    found = Leaders(1, 5)
    query = np.full((1, 16), -1.0)
    query[0, 3] = 500
    opened = tree.search(np.array([-1]), query, np.ones((1, 2), bool), np.array([-np.inf]), np.array([np.inf]), found)
    best = np.lexsort((tree.ids, -(tree.vectors @ query[0])))[:5]
    assert found.ids.tolist() == tree.ids[best].tolist() and opened < 12


def test_irregular_tables(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives.mine_negatives(table.limit(0), table.vec_id == 0).count() == 0
    assert hard_negatives.mine_negatives(table, table.vec_id == -1).count() == 0
    twice = spark.createDataFrame([(0, [1.0], 1, 0, 0)] * 2 + [(1, [1.0], 1, 0, 0)] * 2 + [(2, [0.9], 2, 0, 0)] * 2, SCHEMA)
    found = hard_negatives.mine_negatives(twice, twice.vec_id == 0)
    assert sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id) for r in found.collect()) == [(0, 1, 1, 2), (0, 1, 2, 2)]
    with pytest.raises(Exception, match="too large"):
        hard_negatives.mine_negatives(spark.createDataFrame([(0, [1e9], 1, 0, 0)], SCHEMA), twice.vec_id == 0).count()
