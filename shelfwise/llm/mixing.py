"""Mixing sources to target weights by repeating documents.

The tokens (words) of each source are added up and set against the source's target, which
gives a repetition rate. A document is emitted floor(rate) times, plus once more with a
probability of the remaining fraction, drawn from a hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import documents, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) for ``sizes`` (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn and divide ``share`` times
    the total size by weight. No target exceeds ``most`` times its source's size; what is above
    goes to the other sources by weight, until none is above. So each target is the smaller of
    its limit and a common level times its weight. The level follows from running totals over
    the sources in order of limit / weight, where the sources up to some point are at their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", turn).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rows = (
        rows.withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("full", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
    )
    # What the rest would share rises while sources at their limit are left out, and falls from
    # the first one that is not, so the highest level is the right one.
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def repeats(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """Each row of ``docs`` as a struct ``document``, with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_repeats``.

    The draw depends on ``doc_id`` and ``seed`` alone, or on the text where the id is null, so a
    rerun repeats it. A null text or one without words has size 0, and a source without words
    repeats its documents 0 times. Rows without a source are one source. An empty table gives
    an empty result.
    """
    sized = docs.select(F.struct("*").alias("document"), "source", word_count(F.col("text").cast("string")).alias("mix_size"))
    sizes = sized.groupBy("source").agg(F.sum("mix_size").alias("source_size"))
    # One row per source, written once, so that the rates are fixed and their size is known.
    rates = stored(source_targets(sizes, weights, share, most), "source_rates")
    rates = rates.select(F.col("source").alias("_source"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"))
    rate = F.when(F.col("mix_source_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.coalesce(F.col("document.doc_id").cast("string"), F.col("document.text").cast("string"), F.lit("")), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    count = (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")
    joined = sized.join(rates, sized["source"].eqNullSafe(rates["_source"]))
    return joined.select("document", "mix_size", "mix_source_size", "mix_target", count.alias("mix_repeats"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with the same columns."""
    taken = repeats(docs, **options).where("mix_repeats > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("mix_repeats")))).select("document.*")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return repeats(documents(spark, tables).select("doc_id", "text", "source")).select(
        "document.doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_repeats")).alias("taken"),
    )
