"""Quality of documents, from a regularised quadratic discriminant over text statistics.

Each class gets the mean and covariance of its labelled documents' statistics, the covariance
shrunk towards the pooled one and towards its own diagonal. A document's score is the
probability of the good class, from the difference of the two Gaussian log densities, whose
Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import documents, held_out, stored, worker_state
from shelfwise.llm.words import byte_tables, pieces, text_bytes, word_hashes

FOLDS, FOLD = 3, 1
STATISTICS = (
    "length", "word length", "marks", "capitals", "digits", "sentence ends", "lines", "repeats in a row", "new words",
)
# Shares of the pooled covariance and of the diagonal in each class's covariance.
POOLED, DIAGONAL = 0.1, 0.1
_KINDS = ("blank", "small", "capital", "digit", "stop", "mark", "line", "other")


def _kinds() -> np.ndarray:
    kinds = np.full(256, _KINDS.index("other"), np.int8)
    for name, members in (
        ("mark", range(33, 127)), ("small", range(97, 123)), ("capital", range(65, 91)), ("digit", range(48, 58)),
        ("stop", b".,;:?'\"-()/"), ("blank", b" \t\r\x0b\x0c"), ("line", b"\n"),
    ):
        kinds[list(members)] = _KINDS.index(name)
    return kinds


def statistics(texts: pa.Array) -> np.ndarray:
    """An array (texts, statistics); lengths as logarithms, shares as square roots."""
    tables, kinds = worker_state("word_tables", byte_tables), worker_state("byte_kinds", _kinds)
    data, bounds = text_bytes(texts)
    hashes, words = word_hashes(texts, tables)
    out = np.zeros((len(texts), len(STATISTICS)))
    at = 0
    for i, count in enumerate(words.tolist()):
        own = hashes[at : at + count]
        at += count
        size = int(bounds[i + 1] - bounds[i])
        blank, small, capital, digit, stop, mark, line, _ = np.bincount(kinds[data[bounds[i] : bounds[i + 1]]], minlength=len(_KINDS)).tolist()
        some, pairs = max(count, 1), max(count - 1, 1)
        out[i] = (
            np.log1p(size) / 4,
            np.log1p((size - blank - line) / some),
            np.sqrt(mark / some),
            np.sqrt(capital / max(capital + small, 1)),
            np.sqrt(digit / max(size, 1)),
            np.sqrt(stop / some),
            np.sqrt(line / some),
            np.sqrt(np.count_nonzero(own[1:] == own[:-1]) / pairs),
            np.log1p(len(np.unique(own))) / np.log1p(some),
        )
    return out


def fit(moments: dict[int, tuple[int, np.ndarray, np.ndarray]]) -> dict | None:
    """Means, Cholesky factors and offsets of classes 0 and 1 from (rows, sums, sums of products).

    None unless both classes have rows.
    """
    if any(moments.get(c, (0,))[0] == 0 for c in (0, 1)):
        return None
    means = {c: s / n for c, (n, s, _) in moments.items()}
    own = {c: p / n - np.outer(means[c], means[c]) for c, (n, _, p) in moments.items()}
    total = sum(n for n, _, _ in moments.values())
    pooled = sum(moments[c][0] / total * own[c] for c in own)
    model = {}
    for c in (0, 1):
        cov = (1 - POOLED - DIAGONAL) * own[c] + POOLED * pooled + DIAGONAL * np.diag(np.diag(own[c])) + 1e-4 * np.eye(len(pooled))
        factor = np.linalg.cholesky(cov)
        prior = np.log(moments[c][0] / total)
        model[c] = (means[c], np.linalg.inv(factor), prior - np.log(np.diag(factor)).sum())
    return model


def score(model: dict | None, x: np.ndarray) -> np.ndarray:
    """The probability of class 1 for each row of ``x``; 0.5 without a model."""
    if model is None:
        return np.full(len(x), 0.5)
    density = [offset - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1) for mean, whiten, offset in (model[0], model[1])]
    return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in pieces(batch.column(1)):
            x = statistics(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(texts)), *(pa.array(column) for column in x.T)],
                names=["doc_id", *(f"x{k}" for k in range(x.shape[1]))],
            )


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(model, x))], names=["doc_id", "score"])

    return run


def describe(docs: DataFrame) -> DataFrame:
    """(doc_id, x0, x1, ...): the statistics of each text."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_described, f"doc_id {kind}, " + ", ".join(f"x{k} double" for k in range(len(STATISTICS))))


def learn(described: DataFrame, labels: DataFrame) -> dict | None:
    """The model of the rows of ``describe`` whose ``doc_id`` has a quality of 0 or 1 in ``labels``; see ``fit``."""
    n = len(STATISTICS)
    products = [(i, j) for i in range(n) for j in range(i, n)]
    sums = [F.sum(f"x{i}") for i in range(n)] + [F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in products]
    known = labels.select("doc_id", "quality").where("quality in (0, 1)").distinct()
    moments = {}
    for row in described.join(known, "doc_id").groupBy("quality").agg(F.count("*"), *sums).collect():
        products_of = np.zeros((n, n))
        for (i, j), value in zip(products, row[2 + n :]):
            products_of[i, j] = products_of[j, i] = value
        moments[int(row[0])] = (row[1], np.array(row[2 : 2 + n]), products_of)
    return fit(moments)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted), one row per row of ``docs``.

    Learns from every row of ``labels`` (doc_id, quality) whose document is in ``docs`` and whose
    quality is 0 or 1. ``score`` is the probability of quality 1, ``predicted`` is 1 from 0.5 on.
    A null text counts as empty. With labels of one class only, all scores are 0.5. Only the
    text decides a score; other columns are ignored.
    """
    described = stored(describe(docs), "text_statistics")
    kind = described.schema["doc_id"].dataType.simpleString()
    scored = described.mapInArrow(_scored(learn(described, labels)), f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose predicted quality is 0, all columns kept.

    Each text is judged where it is read, so no text is stored or shuffled.
    """
    model = learn(describe(docs), labels)

    def good(texts: pa.Array) -> pa.Array:
        found = [score(model, statistics(part)) >= 0.5 for _, part in pieces(texts)]
        return pa.array(np.concatenate([np.zeros(0, bool), *found]))

    return docs.where(F.arrow_udf(good, "boolean")(F.col("text").cast("string")))


def training_labels(spark: SparkSession, tables: str, folds: int = FOLDS, fold: int = FOLD) -> DataFrame:
    """The labels outside the fold that is held out to measure accuracy."""
    return spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet").where(~held_out("doc_id", folds, fold))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of each document, and whether it lies in the held-out fold."""
    scored = score_quality(documents(spark, tables), training_labels(spark, tables))
    return scored.select("doc_id", held_out("doc_id", FOLDS, FOLD).alias("held_out"), "score", "predicted")
