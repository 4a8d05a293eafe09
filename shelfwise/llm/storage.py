"""Intermediate tables in the cluster's shared folder, and state that lives in a Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import run_folder


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new folder of the shared root and continue from the written table.

    The copy survives lost executors, fixes values such as generated ids, and has a known
    size, so Spark broadcasts it in a later join only when it is small enough. Spark reads
    thousands of rows of a file at once, so a table of very large rows needs ``rows_per_file``.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text falls into the given fold; a null id never does."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """A stored copy of ``docs``: each row as a struct ``document``, with a number of its own, ``_row``.

    Decisions about rows refer to the number, as a ``doc_id`` may be null or repeated. Within the
    struct, no column of the caller can clash with it.
    """
    return stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("_row")), "keyed_rows")


def row_texts(keyed: DataFrame) -> DataFrame:
    """(doc_id, text) of ``keyed_rows`` with the row's number as its id."""
    return keyed.select(F.col("_row").alias("doc_id"), "document.text")


def keep_rows(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``keyed_rows`` whose number is in ``kept`` (_row), as they were."""
    return keyed.join(kept, "_row", "left_semi").select("document.*")


def worker_state(key: Any, make: Callable[[], Any]) -> Any:
    """``make()`` once per Python worker; later tasks in the same worker get the same object."""
    import sys
    import types

    home = sys.modules.setdefault("_corpus_worker_state", types.ModuleType("_corpus_worker_state"))
    held = home.__dict__.setdefault("held", {})
    if key not in held:
        held[key] = make()
    return held[key]


def bounded_blocks(rows: DataFrame, most: int, weight: str | None = None) -> Iterator[list[Row]]:
    """The rows of a stored table in lists of bounded size, to send to all tasks one list at a time.

    A list ends at ``most`` rows or, with the name of a column of sizes, when these add up to
    ``most``. Rows come one partition at a time, so the whole table is never held at once.
    """
    block, held = [], 0
    for row in rows.toLocalIterator():
        size = 1 if weight is None else row[weight]
        if block and held + size > most:
            yield block
            block, held = [], 0
        block.append(row)
        held += size
    if block:
        yield block
