"""Personal data in texts: addresses and numbers by their form, and terms that give them away.

1. Email addresses, IP addresses, payment cards and phone numbers are found by their form.
   Each value is a protected entity.
2. The words around each occurrence are counted with it over the whole corpus. How much a term
   reveals of an entity is their pointwise mutual information as a share of the entity's own
   information: 1 if the term occurs only with the entity, 0 if they are independent.
3. Terms above a first threshold are generalised, above a second one removed, wherever they occur.
   A term counts only if it is seen with the entity in several different surroundings, so that
   copies and near copies of a text don't make its words revealing.

Terms are counted and searched in blocks of bounded size, each in one pass over the texts; words
of the corpus are never shuffled.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import bounded_blocks, documents, stored, worker_state
from shelfwise.llm.words import byte_tables, pieces, word_hashes

KINDS = ("email", "ip", "card", "phone", "term")
# Words on each side of an entity that are counted with it.
AROUND = 8
# Different surroundings in which a term must meet an entity: the inverse chance that two of their
# meetings lie in the same ones.
SURROUNDINGS = 3
# Shares of an entity's information from which a term is generalised and removed.
GENERALISED, REMOVED = 0.9, 0.97
# Terms that are counted or searched in one pass over the texts.
SENT = 1 << 19

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A start within a run of digits could only fail like the start of the run, so it isn't tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
_SPAN = "array<struct<start int, kind int, end int>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each ``@`` is tried once, so long runs of letters take no longer."""
    low = at = 0
    while (at := text.find("@", at)) >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        low = at = found.end() if found else at + 1


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data that its form shows, in code points, by start and kind."""
    found = [(start, 0, end) for start, end in emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = re.sub("[ -]", "", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def terms_outside(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Where the terms of a text start and end, without those that share a character with one of ``spans``."""
    found, reach, at = [], 0, 0
    for m in _WORD.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= m.start():
            found.append(m.span())
    return found


def meetings(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Each protected entity of a text with each term near it, once, and the longest other term there.

    The longest term stands for the surroundings, as near copies mostly share it and other texts
    don't. An empty term stands for the entity itself.
    """
    places = terms_outside(text, spans) if spans else []
    starts = [start for start, _ in places]
    found: dict[tuple[str, str], str] = {}
    for start, kind, end in spans:
        value = text[start:end].lower() if kind < 2 else re.sub("[^0-9]", "", text[start:end])
        at = bisect_left(starts, start)
        terms = [text[a:b].translate(_LOWER) for a, b in places[max(0, at - AROUND) : at + AROUND]]
        longest, second = (*sorted(set(terms), key=lambda t: (-len(t), t)), "", "")[:2]
        for term in ("", *terms):
            found.setdefault((f"{KINDS[kind]} {value}", term), second if term == longest else longest)
    return [{"entity": entity, "term": term, "around": around} for (entity, term), around in found.items()]


def _detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    met = pa.list_(pa.struct([("entity", pa.string()), ("term", pa.string()), ("around", pa.string())]))
    for batch in batches:
        spans, near = [], []
        for text in batch.column(2).to_pylist():
            found = base_spans(text or "")
            spans.append([dict(zip(("start", "kind", "end"), s)) for s in found])
            near.append(meetings(text, found) if found else [])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, span), pa.array(near, met)], names=["doc_id", "digest", "spans", "met"])


def _term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(texts, worker_state("letter_tables", lambda: byte_tables(letters_only=True)))


def _counted(terms: list[str]):
    """How many texts of a task hold each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, _ = _term_hashes(pa.array(terms))
        order = np.argsort(hashes)
        hashes, total = hashes[order], np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                words, counts = _term_hashes(texts)
                at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
                asked = hashes[at] == words
                held = np.unique(np.repeat(np.arange(len(counts)), counts)[asked] * len(hashes) + at[asked])
                total += np.bincount(held % len(hashes), minlength=len(hashes))
        yield pa.RecordBatch.from_arrays([pa.array(terms).take(pa.array(order)), pa.array(total)], names=["term", "holders"])

    return run


def _marked(shares: dict[str, float]):
    """The places of revealing terms in the texts that hold any."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = np.sort(_term_hashes(pa.array(list(shares)))[0])
        for batch in batches:
            for first, texts in pieces(batch.column(1)):
                words, counts = _term_hashes(texts)
                asked = hashes[np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)] == words
                rows = np.unique(np.repeat(np.arange(len(counts)), counts)[asked])
                out = []
                for text in texts.take(pa.array(rows)).to_pylist():
                    places = ((a, b, shares.get(text[a:b].translate(_LOWER))) for a, b in terms_outside(text, base_spans(text)))
                    out.append([{"start": a, "kind": 4, "end": b, "share": share} for a, b, share in places if share is not None])
                digests = batch.column(0).slice(first, len(texts)).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([digests, pa.array(out, span)], names=["digest", "terms"])

    return run


def revealing_terms(texts: DataFrame, found: DataFrame) -> DataFrame:
    """(term, share): terms that give away at least ``GENERALISED`` of an entity's information.

    ``found`` holds the entities and terms that meet in each of ``texts``.
    """
    met = found.select(F.explode("met").alias("m")).select("m.*").groupBy("entity", "term", "around").agg(F.count("*").alias("n"))
    n = F.col("n").cast("double")
    surroundings = F.sum(n) * F.sum(n) / F.sum(n * n)
    met = stored(met.groupBy("entity", "term").agg(F.sum("n").alias("both"), surroundings.alias("surroundings")), "entity_terms")
    pairs = met.where((F.col("term") != "") & (F.col("surroundings") >= SURROUNDINGS))
    candidates = stored(pairs.select("term").distinct(), "candidate_terms")
    holders = texts.sparkSession.createDataFrame([], "term string, holders long")
    for block in bounded_blocks(candidates, SENT):
        counted = texts.select("text").mapInArrow(_counted([row["term"] for row in block]), "term string, holders long")
        holders = holders.union(stored(counted.groupBy("term").agg(F.sum("holders").alias("holders")), "term_holders"))
    entities = met.where("term = ''").select("entity", F.col("both").alias("entities"))
    # The information of an entity is ln(documents / entities); a term takes all of it but this part.
    total = found.count()
    left = F.log(F.col("holders") / F.col("both")) / F.log(total / F.col("entities"))
    known = pairs.join(entities, "entity").join(holders, "term").where(F.col("entities") < total)
    return known.groupBy("term").agg(F.max(1 - left).alias("share")).where(F.col("share") >= GENERALISED)


def _found(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Personal data by its form for each row of ``docs``, and (digest, terms) for each text with revealing terms."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", F.unhex(F.md5(text.cast("binary"))).alias("digest"), text.alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    met = "array<struct<entity string, term string, around string>>"
    found = stored(texts.mapInArrow(_detect, f"doc_id {kind}, digest binary, spans {_SPAN}, met {met}"), "personal_data")
    shape = "digest binary, terms array<struct<start int, kind int, end int, share double>>"
    marked = docs.sparkSession.createDataFrame([], shape)
    for block in bounded_blocks(stored(revealing_terms(texts, found), "revealing_terms"), SENT):
        places = texts.select("digest", "text").mapInArrow(_marked({row["term"]: row["share"] for row in block}), shape)
        marked = marked.union(stored(places.groupBy("digest").agg(F.first("terms").alias("terms")), "term_places"))
    return found.drop("met"), marked.groupBy("digest").agg(F.flatten(F.collect_list("terms")).alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans), one row per row of ``docs``: where its text holds personal data or terms that give it away.

    A span has a start and an end in code points and a kind, its place in ``KINDS``. Spans are
    in order of start and kind. A null text counts as empty. Ids may be null or repeated, as
    each row is judged by its own text; other columns are ignored.
    """
    found, marked = _found(docs)
    terms = F.transform(F.coalesce("terms", F.array()), lambda t: F.struct(t["start"], t["kind"], t["end"]))
    return found.join(marked, "digest", "left").select("doc_id", F.array_sort(F.concat("spans", terms.cast(_SPAN))).alias("spans"))


def _replaced(texts: pa.Array, terms: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts.to_pylist(), terms.to_pylist()):
        spans = [(start, end, f"[{KINDS[kind]}]") for start, kind, end in base_spans(text or "")]
        spans += [(t["start"], t["end"], "[term]" if t["share"] >= REMOVED else f"{text[t['start']]}.") for t in own or ()]
        done, parts = 0, []
        for start, end, instead in sorted(spans):
            if end > done:
                parts += [(text[done:start] + instead) if start >= done else ""]
                done = end
        out.append("".join(parts) + text[done:] if spans else text)
    return pa.array(out, pa.string())


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[email]``; all other columns stay.

    A term that gives nearly all of an entity away becomes ``[term]``; one that gives away less, but
    still too much, is cut to its first letter. Of overlapping spans the first one names the
    whole. A text without any stays as it is, a null one null.
    """
    _, marked = _found(docs)
    text = F.col("text").cast("string")
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary"))).alias("digest"))
    instead = F.arrow_udf(_replaced, "string")(F.col("text"), F.col("terms"))
    return rows.join(marked, "digest", "left").select(F.col("row").withField("text", instead).alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_personal_data(documents(spark, tables))

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = listed(F.filter("spans", lambda s: s["kind"] < 4))
    return found.select("doc_id", *map(number, range(4)), F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
