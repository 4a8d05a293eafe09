"""Ranked documents against SQL over all documents."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import term_ranking


def expected(docs, items) -> list[tuple]:
    """By SQL over two tables of (id, text)."""
    with duckdb.connect() as db:
        db.sql("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
        db.sql("CREATE TABLE benchmark (item_id BIGINT, text VARCHAR)")
        db.executemany("INSERT INTO documents VALUES (?, ?)", docs)
        db.executemany("INSERT INTO benchmark VALUES (?, ?)", items)
        return sorted(db.sql(term_ranking.BENCHMARK_MATCHES_SQL).fetchall())


def found(spark, docs, items) -> list[tuple]:
    index = term_ranking.index_terms(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    return sorted(map(tuple, term_ranking.rank_documents(index, spark.createDataFrame(items, "query_id long, text string")).collect()))


@pytest.mark.parametrize(("block", "sent"), [(16, 50), (512, 1 << 17)])
def test_invented_texts(spark, monkeypatch, odd_texts, block, sent):
    monkeypatch.setattr(term_ranking, "BLOCK", block)
    monkeypatch.setattr(term_ranking, "POOL", 4 * block)
    monkeypatch.setattr(term_ranking, "SENT_TERMS", sent)
    rng = random.Random(4)
    words = [f"w{i}É" for i in range(300)]
    docs = [(100 + i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(300)], k=rng.randint(1, 80)))) for i in range(600)]
    docs += [*odd_texts.items(), (800, docs[5][1]), (801, docs[5][1]), (802, "W1É-w1É"), (803, "+-*/ .,")]
    items = [(i, docs[i * 7][1]) for i in range(30)] + [(40, None), (41, ""), (42, "unheard"), (43, odd_texts[13]), (44, "one 日本語")]
    assert found(spark, docs, items) == expected(docs, items)


def test_tables(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, term_ranking.benchmark_matches(spark, small).collect())) == expected(docs, items)


def test_irregular_tables(spark, no_docs, odd_docs, unkeyed_docs):
    asked = odd_docs.select(odd_docs.doc_id.alias("query_id"), "text", "key")
    assert term_ranking.rank_documents(term_ranking.index_terms(no_docs), asked).count() == 0
    assert term_ranking.rank_documents(term_ranking.index_terms(odd_docs), asked.limit(0)).count() == 0
    named = unkeyed_docs.select(unkeyed_docs.doc_id.cast("string").alias("query_id"), "text")
    # Each row is a query of its own, also with a repeated id or none; both rows with the id 5 match.
    best = term_ranking.rank_documents(term_ranking.index_terms(unkeyed_docs), named).collect()
    assert sorted((r.query_id, r["rank"], r.doc_id) for r in best) == [("5", 1, 5)] * 2 + [("5", 2, 5)] * 2


def test_a_file_of_the_index_holds_few_blocks(spark):
    texts = spark.range(0, 20 * term_ranking.BLOCK, 1, 1).selectExpr("id AS doc_id", "concat('word ', id) AS text")
    index = term_ranking.index_terms(texts)
    files = index.groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) >= 20
    assert max(f["count"] for f in files) <= 8
