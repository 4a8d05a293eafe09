"""Groups of documents with the same text, found by deterministic block naming.

Each text is cut into blocks of a fixed number of bytes. Equal blocks get the same integer
name, different blocks different ones; then each pair of neighbouring names gets a name of
its own, and so on, halving the number of names until one is left per document. Names are
given by comparing contents, so two documents share their last name exactly when their
texts are equal: a hash only decides where blocks meet, never whether they are equal.

All steps are DataFrame operations. The text itself is shuffled once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import documents, keep_rows, keyed_rows, row_texts, stored

BLOCK_BYTES = 4096


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, all other characters as they are.

    ``lower`` does just that to a text of ASCII only, and faster.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _meeting_key(block: Column) -> Column:
    return F.xxhash64(block)


def _blocks(docs: DataFrame, block_bytes: int, meeting_key) -> DataFrame:
    text = docs.select("doc_id", lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    body = text.select("doc_id", F.sha2("text", 256).alias("sha"), F.col("text").cast("binary").alias("body"))
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("body") / block_bytes)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.substring(F.col("body"), i * block_bytes + 1, F.lit(block_bytes)))
    blocks = body.withColumn("n", count).select("doc_id", "sha", "n", F.posexplode(cut).alias("pos", "block"))
    return blocks.withColumn("key", meeting_key(F.col("block")))


def _first_names(docs: DataFrame, block_bytes: int, meeting_key) -> DataFrame:
    """(doc_id, sha, n, pos, name) for each block of each document."""
    blocks = _blocks(docs, block_bytes, meeting_key)
    # Blocks meet by key and are sorted there by content. Partial sets are merged before the
    # shuffle, so a block that many documents share travels once per task.
    met = blocks.groupBy("key").agg(F.array_sort(F.collect_set("block")).alias("contents"))
    names = met.select("key", (F.size("contents") > 1).alias("shared_key"), F.explode("contents").alias("block"))
    names = names.select("key", "shared_key", F.when(F.col("shared_key"), F.col("block")).alias("block"), F.monotonically_increasing_id().alias("name"))
    names = stored(names, "block_names")
    out = ["doc_id", "sha", "n", "pos", "name"]
    named = blocks.drop("block").join(names.where("not shared_key").select("key", "name"), "key").select(out)
    # Different blocks under one key are told apart by content; there are hardly ever any.
    contested = names.where("shared_key").select("key", "block", "name")
    if not contested.isEmpty():
        named = named.union(blocks.join(contested, ["key", "block"]).select(out))
    return stored(named.distinct(), "named_blocks")


def _name_pairs(names: DataFrame) -> DataFrame:
    """One level up: neighbouring names in pairs, each distinct pair with a new name."""
    first = F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left")
    second = F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")
    pairs = names.groupBy("doc_id", "sha", "n", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(first, second)
    pairs = stored(pairs, "pairs")
    new = stored(pairs.select("left", "right").distinct().sort("left", "right").withColumn("name", F.monotonically_increasing_id()), "pair_names")
    up = pairs.join(new, ["left", "right"])
    return stored(up.select("doc_id", "sha", F.ceil(F.col("n") / 2).cast("int").alias("n"), "pos", "name"), "named_blocks")


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES, meeting_key=_meeting_key) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per document.

    Texts are equal when identical after lower-casing A-Z; of equal texts the row with the
    largest ``doc_id`` stays (a null id only when all are null). A null text is empty, and
    empty texts are equal. A row repeated with the same id and text is one document. Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    names, level, done = _first_names(docs, block_bytes, meeting_key), 0, []
    while True:
        # Texts that end at different levels have different numbers of blocks, so they differ.
        done.append(names.where("n = 1").select("doc_id", "sha", F.lit(level).alias("level"), "name"))
        names = names.where("n > 1")
        if names.isEmpty():
            break
        names, level = _name_pairs(names), level + 1
    identities = done[0]
    for more in done[1:]:
        identities = identities.union(more)
    groups = stored(identities.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy_groups")
    return identities.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest ``doc_id``, all columns kept."""
    keyed = keyed_rows(docs)
    groups = exact_copies(row_texts(keyed)).select(F.col("doc_id").alias("_row"), "keep_id")
    # A null id is the smallest.
    last = keyed.select("_row", "document.doc_id").join(groups, "_row").groupBy("keep_id").agg(F.max(F.struct("doc_id", "_row")).alias("last"))
    return keep_rows(keyed, last.select("last._row"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are exact copies of another, and which one stays."""
    return exact_copies(documents(spark, tables))
