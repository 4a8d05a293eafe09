"""Exact and near copies against plain Python over small documents."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from invented_texts import prose
from shelfwise.llm import exact_copies, near_copies, quality, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None) -> set:
    found = (text or "").translate(LOWER).encode().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def groups_of(texts: dict, percent: int) -> dict:
    sets, least = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            ends = sorted((root(a), root(b)))
            least[ends[1]] = ends[0]
    return {i: (i, len(sets[i]), root(i), root(i) == i) for i in texts}


def exact_rows(texts: dict) -> set:
    normal = {i: (t or "").translate(LOWER) for i, t in texts.items()}
    rows = set()
    for i, t in normal.items():
        same = [j for j, u in normal.items() if u == t]
        rows.add((i, max(same), len(same), i == max(same), hashlib.sha256(t.encode()).hexdigest()))
    return rows


def weak_key(block):
    """Two keys for all blocks, so that different blocks meet under one."""
    return F.length(block) % 2


@pytest.mark.parametrize("options", [{}, {"block_bytes": 7}, {"block_bytes": 64, "meeting_key": weak_key}])
def test_exact_copies(odd_docs, odd_texts, options):
    docs = odd_docs if options.get("block_bytes") != 7 else odd_docs.where("doc_id <= 12 or doc_id >= 19")
    texts = {r.doc_id: odd_texts[r.doc_id] for r in docs.select("doc_id").collect()}
    assert {tuple(r) for r in exact_copies.exact_copies(docs, **options).collect()} == exact_rows(texts)


def test_near_copies(odd_docs, odd_texts):
    found = {tuple(r) for r in near_copies.near_copies(odd_docs).collect()}
    assert found == set(groups_of(odd_texts, 85).values())


def test_large_group_of_near_copies_is_found_block_by_block(spark):
    rng = random.Random(5)
    base = [str(rng.random()) for _ in range(150)]
    texts = {}
    for i in range(500):
        own = list(base)
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(150)] = str(rng.random())
        texts[i] = " ".join(own)
    found = near_copies.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == set(groups_of(texts, 85).values())


@pytest.mark.parametrize("job", [exact_copies.exact_copies, near_copies.near_copies])
def test_empty_and_unkeyed_tables(no_docs, unkeyed_docs, job):
    assert job(no_docs).count() == 0
    assert {r.doc_id for r in job(unkeyed_docs).collect()} == {None, 5}


def test_dropping_copies_keeps_columns(odd_docs, unkeyed_docs):
    assert exact_copies.drop_exact_copies(odd_docs).columns == odd_docs.columns
    assert near_copies.drop_near_copies(odd_docs).where("doc_id = 5").count() == 0
    assert near_copies.drop_near_copies(unkeyed_docs).where("doc_id is null").count() == 2


def test_corpus_keeps_one_of_documents_that_share_80_percent(spark):
    words_of = prose(7, 110).split()
    changed = [*words_of[:30], "other", *words_of[31:70], "again", *words_of[71:]]
    texts = {1: " ".join(words_of), 2: " ".join(changed)}
    assert len({group[2] for group in groups_of(texts, 80).values()}) == 1 < len({group[2] for group in groups_of(texts, 85).values()})
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()] == [1]


@pytest.mark.parametrize("job", [exact_copies.drop_exact_copies, near_copies.drop_near_copies])
def test_repeated_rows_and_rows_without_an_id_are_dropped_one_by_one(spark, job):
    rows = [(5, "twice"), (5, "twice"), (None, "no id"), (None, "no id"), (None, "own text"), (None, "twice"), (5, "other text")]
    found = job(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(5, "twice"), (None, "no id"), (None, "own text"), (5, "other text")]))


def test_poor_rows_go_whatever_their_id(spark):
    # Made-up junk against made-up prose.
    junk = ["".join(random.Random(i).choices("#$%0123456789|", k=300)) for i in range(40)]
    good = [prose(i, 60 + i) for i in range(40)]
    docs = [*enumerate(good[:36]), *enumerate(junk[:36], 100), *((None, t) for t in good[36:] + junk[36:]), (3, junk[0])]
    labels = spark.createDataFrame([(i, 1) for i in range(4, 36)] + [(i, 0) for i in range(100, 136)], "doc_id long, quality int")
    found = quality.drop_poor(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    assert sorted(r.text for r in found.collect()) == sorted(good)


def test_word_hashes_do_not_depend_on_steps(monkeypatch):
    texts = pa.array(["Alpha beta", None, "", "  gamma\talpha ", "x" * 5000 + " beta", "ALPHA"])
    whole, counts = words.word_hashes(texts, words.byte_tables())
    monkeypatch.setattr(words, "STEP", 7)
    assert (words.word_hashes(texts, words.byte_tables())[0] == whole).all()
    assert counts.tolist() == [2, 0, 0, 2, 2, 1]
    assert whole[0] == whole[3] == whole[6] and whole[1] == whole[5] and len(set(whole.tolist())) == 4


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    shared, a, b = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (800, 100, 100))
    sets = [np.concatenate((shared, a)), np.concatenate((b, shared)), shared[:3]]
    signatures = near_copies.superminhash(np.concatenate(sets), np.array([len(s) for s in sets]))
    assert abs((signatures[0] == signatures[1]).mean() - 0.8) < 0.08
    alone = near_copies.superminhash(sets[2], np.array([3]))
    assert (alone[0] == signatures[2]).all() and signatures[2].max() < np.iinfo(np.uint32).max
