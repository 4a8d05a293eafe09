"""Targets against a step-by-step division, and the repeats that follow from them."""

from __future__ import annotations

import random

import pytest

from shelfwise.llm import mixing


def divided(sizes: dict) -> dict:
    """Divide by weight, cut what is above its limit, and share the excess again until none is."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, rest, free = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), list(order)
    while free and rest > 1e-9:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(0.0, target[s] - 2 * sizes[s]) for s in free)
        target = {s: min(t, 2.0 * sizes[s]) for s, t in target.items()}
        free = [s for s in free if target[s] < 2 * sizes[s]]
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([0, 1, 10, 500, 9000]) * rng.randint(1, 9) for i in range(rng.randint(1, 12))} | {None: 70, "É": 3}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in found} == divided(sizes)


def test_taken_words_come_near_the_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 30), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [r.asDict() for r in mixing.repeats(docs).collect()]
    assert len(found) == 6000 and max(r["mix_repeats"] for r in found) <= 2
    for source in ("a", "b", "c", None):
        own = [r for r in found if r["document"]["source"] == source]
        taken = sum(r["mix_size"] * r["mix_repeats"] for r in own)
        assert taken == pytest.approx(own[0]["mix_target"], rel=0.06)
    assert mixing.mix_sources(docs).count() == sum(r["mix_repeats"] for r in found)


def test_rows_without_an_id_are_drawn_each_on_its_own(spark):
    docs = spark.createDataFrame([(None, f"w {i}", "a" if i % 2 else "b") for i in range(4000)], "doc_id long, text string, source string")
    found = mixing.repeats(docs).groupBy("document.source").agg({"mix_repeats": "sum", "mix_target": "max"}).collect()
    assert all(2 * r["sum(mix_repeats)"] == pytest.approx(r["max(mix_target)"], rel=0.06) for r in found)


def test_odd_tables(odd_docs, no_docs, unkeyed_docs):
    assert mixing.repeats(odd_docs).count() == odd_docs.count()
    assert mixing.mix_sources(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(no_docs).count() == 0
    assert mixing.repeats(unkeyed_docs).count() == 4
