"""Tokens per document, from a two-tier table of word lengths that each task looks up.

Tier one is a compact hash table, broadcast once, of the words that the vocabulary itself
lists as whole; a BPE vocabulary consists of the most frequent words, and its size bounds the
table. Tier two is a cache in each Python worker for all other words, which are encoded when
first met. Words never leave the task that reads them, so no shuffle takes place.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.bpe import vocabulary_file
from shelfwise.llm.storage import documents, worker_state
from shelfwise.llm.words import pieces

CACHED = 600_000
CACHED_BYTES = 40
LIMIT = 2048


def _lengths(tokenizer, words: list[str]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_lengths(definition: str) -> dict[bytes, int]:
    """Tokens of each word that the vocabulary holds whole, by the word's bytes."""
    spec = json.loads(definition)["model"]
    end = spec.get("end_of_word_suffix") or ""
    words = [w[: len(w) - len(end)] for w in spec["vocab"] if w.endswith(end)]
    words = [w for w in words if w.isascii() and w.isprintable() and w and " " not in w]
    return dict(zip((w.encode() for w in words), _lengths(_tokenizer(definition), words)))


class WordCounter:
    """Counts tokens of texts; words are runs of bytes between ASCII white space, which no token crosses."""

    def __init__(self, definition: str, frequent: dict[bytes, int]) -> None:
        self.tokenizer, self.frequent, self.known = _tokenizer(definition), frequent, dict(frequent)

    def _learn(self, words: set[bytes]) -> dict[bytes, int]:
        """Encode words not met before; long ones are not kept."""
        listed = list(words)
        new = dict(zip(listed, _lengths(self.tokenizer, [w.decode() for w in listed])))
        if len(self.known) + len(new) > CACHED + len(self.frequent):
            self.known = dict(self.frequent)
        self.known.update((w, n) for w, n in new.items() if len(w) <= CACHED_BYTES)
        return new

    def count(self, texts: list[bytes]) -> list[int]:
        split = [text.split() for text in texts]
        found = [list(map(self.known.get, words)) for words in split]
        missing = {w for words, n in zip(split, found) if None in n for w, c in zip(words, n) if c is None}
        new = self._learn(missing) if missing else {}
        return [sum(new[w] if c is None else c for w, c in zip(words, n)) if None in n else sum(n) for words, n in zip(split, found)]


def _counted(definition, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        counter = worker_state(("word_counter", hash(definition.value)), lambda: WordCounter(definition.value, frequent.value))
        for batch in batches:
            for at, texts in pieces(batch.column(1)):
                texts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array([len(t) for t in texts], pa.int64()),
                        pa.array(counter.count(texts), pa.int64()),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    return run


def count_tokens(docs: DataFrame, definition: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit), one row per row of ``docs``.

    ``definition`` is the text of a tokenizer file whose pre-tokenizer drops white space. Counts
    exclude tokens that a tokenizer adds around a text. A null text is empty and has no tokens;
    other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    run = _counted(context.broadcast(definition), context.broadcast(frequent_lengths(definition)))
    counted = texts.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Tokens per document, and whether it exceeds the context limit."""
    return count_tokens(documents(spark, tables), vocabulary_file("word_bpe_49k.json", folder))
