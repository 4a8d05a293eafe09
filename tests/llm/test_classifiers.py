"""Held-out accuracy of both classifiers, and their results on irregular tables."""

from __future__ import annotations

import pytest

from shelfwise.llm import quality, toxicity

JOBS = [(quality.document_quality, quality.score_quality, "quality"), (toxicity.document_toxicity, toxicity.score_toxicity, "toxic")]


@pytest.mark.parametrize("job, score, label", JOBS)
def test_held_out_accuracy(spark, medium, job, score, label):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = job(spark, medium).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.predicted == r[label] for r in rows) >= 0.93 * len(rows)


@pytest.mark.parametrize("job, score, label", JOBS)
def test_odd_tables(spark, odd_docs, no_docs, unkeyed_docs, job, score, label):
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(1, 20)] + [(20, None, None), (None, 1, None)], f"doc_id long, {label} int, text string")
    assert score(no_docs, labels).count() == 0
    assert {r.score for r in score(odd_docs, labels.where(f"{label} = 1")).collect()} == {0.5}
    found = score(odd_docs.union(unkeyed_docs), labels).collect()
    assert len(found) == odd_docs.count() + 4 and all(0 <= r.score <= 1 for r in found)


def test_pairs_count_beside_single_terms():
    import numpy as np

    rng = np.random.default_rng(1)
    x = rng.integers(0, 2, (4000, 4)).astype(np.float32)
    y = (x[:, 0] * x[:, 1]).astype(float)  # toxic only together
    model = toxicity.FactorizationMachine(np.arange(4, dtype=np.uint64))
    model.learn(x, y, passes=40)
    assert ((model.score(x) >= 0.5) == y).all()
