"""Personal data by plain patterns, and terms that give it away. All persons, addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from invented_texts import prose

from shelfwise.llm import personal_data

PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def valid(kind: str, found: str) -> bool:
    digits = [int(d) for d in found if d.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text: str) -> list[str]:
    found = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS) for m in re.finditer(p, text, re.ASCII) if valid(kind, m[0])]
    return [f"{PATTERNS[k][0]}:{start}:{end}" for start, k, end in sorted(found)]


def found_in(text: str) -> list[str]:
    return [f"{personal_data.KINDS[k]}:{start}:{end}" for start, k, end in personal_data.base_spans(text)]


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="a@.1234 -+()é%", max_size=60))
def test_patterns(text):
    assert found_in(text) == expected(text)


@pytest.mark.parametrize(
    "text",
    [
        "mail a.b+c@mail.example.com, x@y, @b.com, a@b.c@d.e, é@example.com, a@@b.c", "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 000255.0.0.01 1.2.3",
        "4539 1488 0343 6467, 4539-1488-0343-6467 and 4539148803436468 or 4539  148803436467", "+1 (017) 555-7713, +49.30.1234567- +1 2",
        "1.2.3.4.5.6.7.8@example.com +1.2.3.4.5.6.7.8.9",
    ],
)
def test_chosen_texts(text):
    assert found_in(text) == expected(text)


def test_long_runs():
    """Neither long runs of letters or digits nor many signs take more than linear time."""
    for part in ("a", "1", "@", "+1", "1.", "a@", "1 ", "a@b."):
        personal_data.base_spans(part * 300_000)
    assert found_in("a" * 300_000 + "@b.cd") == ["email:0:300005"]


@pytest.fixture
def corpus() -> dict[int, str | None]:
    """A nickname that only occurs near one address, a common name near it as well, and near copies of a single letter."""
    rng = random.Random(2)
    texts = {i: prose(i, 80) for i in range(300)}
    for i in range(0, 40, 4):
        words = texts[i].split()
        at = rng.randint(10, 60)
        texts[i] = " ".join([*words[:at], "Zorblatt", "Anna", "wrote@home.example.org", *words[at:]])
    for i in range(100, 200):
        texts[i] += " Anna"
    before, after = prose(999, 20).split(), prose(998, 20).split()
    for i in range(400, 440):
        after[i % 7] = f"w{i}"
        texts[i] = " ".join([*before, "Quixwell alone@home.example.org", *after])
    return texts | {500: "the word zorblatt by itself", 501: None, 502: ""}


def test_revealing_terms(spark, corpus):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in corpus.items()], "doc_id long, text string, digest string, terms int").repartition(4)
    spans = {r.doc_id: [(s.start, personal_data.KINDS[s.kind], s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert set(spans) == set(corpus)
    for i, text in corpus.items():
        base = personal_data.base_spans(text or "")
        names = [(m.start(), 4, m.end()) for m in re.finditer("(?i)zorblatt", text or "")]
        assert spans[i] == [(a, personal_data.KINDS[k], b) for a, k, b in sorted(base + names)]
    clean = {r.doc_id: r for r in personal_data.sanitise(docs).collect()}
    assert clean[0].text == corpus[0].replace("Zorblatt", "[term]").replace("wrote@home.example.org", "[email]")
    assert clean[500].text == "the word [term] by itself" and clean[501].text is None and clean[1].text == corpus[1]
    assert (clean[0].digest, clean[0].terms) == ("x", 1)


def test_tables(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = personal_data.document_personal_data(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("term")] == base
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(kind) for s in base) for kind, _ in PATTERNS]


def test_irregular_tables(spark, odd_docs, no_docs, unkeyed_docs):
    assert personal_data.find_personal_data(no_docs).count() == 0 == personal_data.sanitise(no_docs).count()
    assert personal_data.find_personal_data(odd_docs).count() == odd_docs.count()
    assert sorted(map(str, personal_data.sanitise(unkeyed_docs).collect())) == sorted(map(str, unkeyed_docs.collect()))
