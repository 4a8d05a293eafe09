"""Exact ranking of documents by their terms, with bit-sliced Bloom signatures.

1. Documents are indexed once, in blocks of similar length. A block holds a Bloom signature of
   each document's terms, stored by bit: one bitmap over the documents for each position of
   the signature. Beside them lie the block's terms and each document's exact counts.
2. For a term, the bitmaps of its positions are combined into one that marks every document
   with the term, and a few without it. The weights of a query's terms, added up over these
   bitmaps, bound the score of each document from above.
3. Only documents whose bound reaches the k-th score found so far are scored, from their
   exact counts. Each task keeps its own best k, and the best of these are the best of all.

Queries are sent to the index in blocks of bounded size, and the index is never shuffled. Terms
are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.best import Leaders
from shelfwise.llm.storage import bounded_blocks, documents, stored, worker_state
from shelfwise.llm.words import byte_tables, mix, pieces, word_hashes

TOP = 50
# Documents of a block; documents and terms that are held to be dealt to blocks by their length.
BLOCK, POOL, POOL_TERMS = 512, 8192, 1 << 21
# Blocks in a file of the index. A task holds all blocks of a file at once, some megabytes each.
FILE_BLOCKS = 8
# Signature bits per term of a block's longest document, and positions that a term sets.
BITS, PLACES = 8, 3
# Terms of all queries that are sent to the index at once.
SENT_TERMS = 1 << 17
# Bound cells computed in one step.
CELLS = 1 << 22
_U = np.uint64

# What benchmark_matches returns, as SQL for DuckDB over the tables documents and benchmark.
BENCHMARK_MATCHES_SQL = r"""
WITH found AS (
    SELECT doc_id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM documents
),
terms AS (
    SELECT doc_id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, count(*)::BIGINT AS tf
    FROM found GROUP BY ALL
),
docs AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM terms GROUP BY doc_id),
corpus AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS words FROM docs),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM terms, corpus GROUP BY term, docs
),
asked AS (
    SELECT DISTINCT item_id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM (SELECT item_id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM benchmark)
),
scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // words))))::BIGINT AS score
    FROM asked JOIN terms USING (term) JOIN weights USING (term) JOIN docs USING (doc_id), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 50
"""

INDEX = (
    "ids array<long>, lengths array<long>, most array<int>, width int, slices binary, "
    "terms array<long>, holders array<int>, ends array<int>, places array<int>, counts array<int>"
)


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of each distinct term of each text, by text, and the length of each text in terms."""
    words, lengths = word_hashes(texts, worker_state("letter_tables", lambda: byte_tables(letters_only=True)))
    words, owner = words.view(np.int64), np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    first = np.ones(len(words), bool)
    first[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(first)
    return owner[first], words[first], np.diff(np.append(first, len(words))), lengths


def signature_places(terms: np.ndarray, width: int) -> np.ndarray:
    """The positions (terms, PLACES) that each term sets in a signature of ``width`` bits, a power of two."""
    drawn = terms.view(_U)[:, None] + np.arange(1, PLACES + 1).astype(_U) * _U(0x9E3779B97F4A7C15)
    return (mix(drawn) & _U(width - 1)).astype(np.int64)


def _block(ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray) -> dict:
    """One row of the index, for documents numbered from 0 in ``doc``."""
    sizes = np.bincount(doc, minlength=len(ids))
    width = 1 << max(6, int(BITS * sizes.max() - 1).bit_length())
    terms, place = np.unique(term, return_inverse=True)
    present = np.zeros((width, BLOCK), bool)
    present[signature_places(terms, width)[place], doc[:, None]] = True
    most = np.zeros(len(ids), np.int32)
    np.maximum.at(most, doc, count.astype(np.int32))
    return {
        "ids": ids, "lengths": lengths, "most": most, "width": width, "slices": np.packbits(present, axis=1).tobytes(),
        "terms": terms, "holders": np.bincount(place, minlength=len(terms)).astype(np.int32),
        "ends": np.cumsum(sizes).astype(np.int32), "places": place.astype(np.int32), "counts": count.astype(np.int32),
    }


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("most", pa.list_(pa.int32())), ("width", pa.int32()),
        ("slices", pa.binary()), ("terms", pa.list_(pa.int64())), ("holders", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())),
        ("places", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())),
    ])
    pool, docs, held = [], 0, 0

    def dealt() -> Iterator[pa.RecordBatch]:
        ids, lengths, term, count = (np.concatenate([part[i] for part in pool]) for i in (0, 1, 3, 4))
        firsts = np.cumsum([0, *(len(part[0]) for part in pool)])
        doc = np.concatenate([part[2] + first for part, first in zip(pool, firsts)])
        sizes = np.bincount(doc, minlength=len(ids))
        starts = np.cumsum(sizes) - sizes
        # Documents without a term can't be found.
        order = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0) :]
        for at in range(0, len(order), BLOCK):
            own = order[at : at + BLOCK]
            entries = ranges(starts[own], starts[own] + sizes[own])
            row = _block(ids[own], lengths[own], np.repeat(np.arange(len(own)), sizes[own]), term[entries], count[entries])
            yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for at, texts in pieces(batch.column(1)):
            doc, term, count, lengths = term_counts(texts)
            pool.append((ids[at : at + len(texts)], lengths, doc, term, count))
            docs, held = docs + len(texts), held + len(term)
            if docs >= POOL or held >= POOL_TERMS:
                yield from dealt()
                pool, docs, held = [], 0, 0
    if pool:
        yield from dealt()


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start to its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def index_terms(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text), one row per block of documents."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(texts.mapInArrow(_index, INDEX), "term_index", FILE_BLOCKS)


class Queries:
    """Queries as lists of places in one sorted array of all their terms."""

    def __init__(self, rows: list[Row]) -> None:
        self.keys = [(row["query"], row["query_id"]) for row in rows]
        self.terms, self.places = np.unique(np.concatenate([np.array(row["terms"], np.int64) for row in rows]), return_inverse=True)
        self.ends = np.cumsum([len(row["terms"]) for row in rows])
        self.starts = np.append(0, self.ends[:-1])
        self.weights = np.zeros(len(self.terms), np.int64)


def _holders(terms: np.ndarray):
    """How many documents hold each of ``terms``, per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for own, holders in zip(batch.column(0), batch.column(1)):
                own, holders = own.values.to_numpy(), holders.values.to_numpy()
                at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                total += np.where(own[at] == terms, holders[at], 0)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "holders"])

    return run


def term_share(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences of a term give, before its weight; grows with the count."""
    return (1_000_000_000 * count) // (1000 * count + 20 * norm)


def _scored(asked: Queries, docs: int, words: int, k: int, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Leaders(len(asked.keys), k)
        found.least[:] = 1
        for batch in batches:
            for row in range(batch.num_rows):
                _score_block({name: batch.column(name)[row] for name in batch.schema.names}, asked, docs, words, found)
        keys = [asked.keys[g] for g in found.group.tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([q for q, _ in keys], pa.int64()), pa.array([i for _, i in keys], kind), pa.array(found.ids), pa.array(found.score)],
            names=["query", "query_id", "doc_id", "score"],
        )

    return run


def _score_block(row: dict, asked: Queries, docs: int, words: int, found: Leaders) -> None:
    """Add the best documents of one block to ``found``."""
    ids, lengths, most, terms, ends, places, counts = (
        row[name].values.to_numpy() for name in ("ids", "lengths", "most", "terms", "ends", "places", "counts")
    )
    width = row["width"].as_py()
    slices = np.frombuffer(row["slices"].as_buffer(), np.uint8).reshape(width, BLOCK // 8)
    norm = 50 + (50 * lengths * docs) // words
    highest = term_share(most.astype(np.int64), norm)

    marked = np.bitwise_and.reduce(slices[signature_places(asked.terms, width)], axis=1)
    weight = asked.weights.astype(float)
    bounds = np.zeros((len(asked.keys), len(ids)))
    at = 0
    while at < len(asked.keys):
        end = max(at + 1, int(np.searchsorted(asked.ends, asked.starts[at] + CELLS // BLOCK, side="right")))
        own = asked.places[asked.starts[at] : asked.ends[end - 1]]
        sums = np.unpackbits(marked[own], axis=1)[:, : len(ids)] * weight[own, None]
        bounds[at:end] = np.add.reduceat(sums, asked.starts[at:end] - asked.starts[at], axis=0)
        at = end
    bounds *= highest

    # The k documents with the highest bounds raise the score to reach for the others.
    first = np.zeros(bounds.shape, bool)
    if len(ids) > found.k:
        np.put_along_axis(first, np.argpartition(-bounds, found.k, axis=1)[:, : found.k], True, axis=1)
    for chosen in (first, ~first):
        query, doc = np.nonzero(chosen & (bounds >= found.least[:, None]))
        if not len(query):
            continue
        needed, column = np.unique(doc, return_inverse=True)
        starts = np.append(0, ends[:-1])
        entries = ranges(starts[needed], ends[needed].astype(np.int64))
        owner = np.repeat(np.arange(len(needed)), ends[needed] - starts[needed])
        # Where the block's terms lie among those of the queries.
        place = np.minimum(np.searchsorted(asked.terms, terms), len(asked.terms) - 1)
        place = np.where(asked.terms[place] == terms, place, -1)[places[entries]]
        asked_for = place >= 0
        place, owner, count = place[asked_for], owner[asked_for], counts[entries][asked_for]
        used, place = np.unique(place, return_inverse=True)
        value = np.zeros((len(used) + 1, len(needed)), np.int64)
        value[place, owner] = asked.weights[used][place] * term_share(count.astype(np.int64), norm[needed][owner])
        line = np.full(len(asked.terms), len(used))
        line[used] = np.arange(len(used))
        sizes = asked.ends - asked.starts
        step = max(1, CELLS // int(sizes.max()))
        for at in range(0, len(query), step):
            own, columns = query[at : at + step], column[at : at + step]
            cells = value[line[asked.places[ranges(asked.starts[own], asked.ends[own])]], np.repeat(columns, sizes[own])]
            score = np.add.reduceat(cells, np.cumsum(sizes[own]) - sizes[own])
            good = score >= found.least[own]
            found.add(own[good], ids[needed[columns[good]]], score[good])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in pieces(batch.column(2)):
            doc, term, _, _ = term_counts(texts)
            sizes = np.bincount(doc, minlength=len(texts))
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(texts)), batch.column(1).slice(at, len(texts)), pa.ListArray.from_arrays(ends, term), pa.array(sizes, pa.int64())],
                names=["query", "query_id", "terms", "size"],
            )


def rank_documents(index: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` best documents for each row of ``queries`` (query_id, text).

    A term is a run of letters and digits, characters beyond ASCII included, with A-Z
    lower-cased; a query's terms count once. Scores are whole numbers, equal ones rank by
    ``doc_id``. Documents without a common term are not listed, so a null or empty query gives
    no row. Queries with equal ids are ranked each on its own.
    """
    spark = index.sparkSession
    asked = queries.select(F.monotonically_increasing_id().alias("query"), "query_id", F.col("text").cast("string").alias("text"))
    kind = asked.schema["query_id"].dataType
    asked = asked.mapInArrow(_query_terms, f"query long, query_id {kind.simpleString()}, terms array<long>, size long").where("size > 0")
    total = F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))
    docs, words = index.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)), total).first()

    schema = f"query long, query_id {kind.simpleString()}, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for rows in bounded_blocks(stored(asked, "query_terms"), SENT_TERMS, "size") if docs else ():
        sent = Queries(rows)
        held = index.select("terms", "holders").mapInArrow(_holders(sent.terms), "term long, holders long")
        for term, holders in held.groupBy("term").agg(F.sum("holders")).collect():
            sent.weights[term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * holders + 1)))
        scored = index.drop("holders").mapInArrow(_scored(sent, docs, words, k, _arrow(kind)), schema)
        found = found.union(stored(scored, "ranked"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _arrow(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents most like each benchmark item, to look for leaked items: (item_id, rank, doc_id, score)."""
    items = spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet")
    found = rank_documents(index_terms(documents(spark, tables)), items.select(F.col("item_id").alias("query_id"), "text"))
    return found.withColumnRenamed("query_id", "item_id")
