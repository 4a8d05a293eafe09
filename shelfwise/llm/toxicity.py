"""Toxicity of documents, from a factorization machine over hashed terms.

Terms are words and the first letters of longer words, as 64-bit hashes. The terms that tell
toxic documents from others best become features. Beside a weight of its own, each feature has
a short vector, and each pair of features that a document holds adds the product of their
vectors; so two terms that are harmless alone can count together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import documents, held_out, stored, worker_state
from shelfwise.llm.words import byte_tables, opening_hashes, pieces, word_hashes

FOLDS, FOLD = 5, 0
OPENINGS = (4, 5)
# Labelled documents to learn from at most, and features to keep at most.
MOST_ROWS, MOST_FEATURES = 20_000, 384
FACTORS = 6


def term_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct term hashes of each text."""
    tables = worker_state("letter_tables", lambda: byte_tables(letters_only=True))
    found = [word_hashes(texts, tables), *(opening_hashes(texts, tables, k) for k in OPENINGS)]
    ends = [np.concatenate(([0], np.cumsum(counts))) for _, counts in found]
    return [np.unique(np.concatenate([h[e[i] : e[i + 1]] for (h, _), e in zip(found, ends)])) for i in range(len(texts))]


class FactorizationMachine:
    """A bias, a weight per feature and a vector per feature, learned on rows of 0/1 features."""

    def __init__(self, features: np.ndarray, factors: int = FACTORS) -> None:
        self.features = np.sort(features)
        rng = np.random.default_rng(11)
        self.bias, self.weights = np.zeros(1), np.zeros(len(features))
        self.vectors = rng.normal(0, 0.05, (len(features), factors))

    def present(self, terms: list[np.ndarray]) -> np.ndarray:
        """An array (documents, features) of 0 and 1."""
        x = np.zeros((len(terms), len(self.features)), np.float32)
        for i, own in enumerate(terms):
            x[i] = np.isin(self.features, own, assume_unique=True)
        return x

    def raw(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.vectors) ** 2 - x @ self.vectors**2).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x), -700, 700)))

    def learn(self, x: np.ndarray, y: np.ndarray, passes: int = 12, batch: int = 256, rate: float = 0.02, decay: float = 1e-4) -> None:
        """Logistic loss, by Adam on shuffled batches; both classes weigh the same in total."""
        rng = np.random.default_rng(7)
        weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
        parts = [self.bias, self.weights, self.vectors]
        mean, square, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
        for _ in range(passes):
            order = rng.permutation(len(y))
            for at in range(0, len(y), batch):
                rows = order[at : at + batch]
                own = x[rows].astype(np.float64)
                error = (self.score(own) - y[rows]) * weight[rows] / len(rows)
                sums = own @ self.vectors
                slopes = [
                    error.sum(keepdims=True),
                    own.T @ error + decay * self.weights,
                    own.T @ (error[:, None] * sums) - (own.T @ error)[:, None] * self.vectors + decay * self.vectors,
                ]
                step += 1
                for p, g, m, s in zip(parts, slopes, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in pieces(batch.column(1)):
            terms = [t.view(np.int64) for t in term_sets(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(terms, pa.list_(pa.int64()))], names=["toxic", "terms"])


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column(1)):
                scores = model.score(model.present(term_sets(texts))) if model else np.full(len(texts), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(scores)], names=["doc_id", "score"])

    return run


def train(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS, most_features: int = MOST_FEATURES) -> FactorizationMachine | None:
    """Learn from ``labels`` (doc_id, toxic) of documents in ``docs``; None unless both classes occur.

    Of more than ``most_rows`` labels, those with the smallest hashes of their ids are used.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.distinct().orderBy(F.xxhash64("doc_id"), "toxic").limit(most_rows)
    # The number of chosen labels has a fixed bound, so they can go to every task.
    rows = docs.join(F.broadcast(chosen), "doc_id").select("toxic", F.col("text").cast("string").alias("text"))
    rows = stored(rows.mapInArrow(_terms, "toxic int, terms array<long>"), "labelled_terms")
    count, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < count:
        return None
    per_term = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    # How far a term's toxic documents are from what its frequency alone would give, in standard deviations.
    share = toxic / count
    distance = F.abs(F.col("t") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    best = per_term.where("n >= 3").orderBy(distance.desc(), "term").limit(most_features).select("term").collect()
    features = np.array([r.term for r in best], np.int64)
    if not len(features):
        return None
    held = rows.select("toxic", F.array_intersect("terms", F.lit(features.tolist())).alias("terms")).toArrow()
    model = FactorizationMachine(features.view(np.uint64))
    x = model.present([np.asarray(t.values, np.int64).view(np.uint64) for t in held.column("terms").combine_chunks()])
    model.learn(x, np.asarray(held.column("toxic"), np.float64))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """(doc_id, score, predicted), one row per row of ``docs``.

    ``score`` is between 0 and 1, higher for texts that are more likely labelled toxic;
    ``predicted`` is 1 from 0.5 on. A null text counts as empty. With labels of one class only,
    all scores are 0.5. Only the text decides a score; other columns are ignored.
    """
    model = train(docs, labels, **options)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scored(model), f"doc_id {kind}, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of each document, and whether it lies in the held-out fold."""
    labels = spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet").where(~held_out("doc_id", FOLDS, FOLD))
    scored = score_toxicity(documents(spark, tables), labels)
    return scored.select("doc_id", held_out("doc_id", FOLDS, FOLD).alias("held_out"), "score", "predicted")
