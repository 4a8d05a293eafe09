"""The nearest master names for names in voucher exports that the masters can't resolve.

Names within a few edits of each other share one of their rarest pairs of letters, so most
names find their nearest master name by a join on these pairs. Only names that are
farther from every master name are compared with all of them, in blocks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.documents import unmapped_from
from shelfwise.plans.vouchers import resolved_masters
from shelfwise.session import materialize
from shelfwise.sources.tables import read_table

# Edits up to which names meet by their letter pairs. One edit changes two pairs at most, so of
# the 2 * NEAR + 1 rarest pairs of either name at least one is then among those of the other.
NEAR = 3
# Pairs of names that one task compares in the search among all master names.
COMPARED = 2_000_000


def compared_form(name: Column) -> Column:
    """Without outer blanks, and A-Z as a-z."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def _letter_pairs(names: DataFrame) -> DataFrame:
    """(side, kind, text, pair) for each pair of neighbouring letters, ends included; repeated pairs are numbered."""
    padded = F.concat(F.lit("\x02"), "text", F.lit("\x03"))
    places = F.sequence(F.lit(1), F.char_length("text") + 1)
    pairs = names.select("side", "kind", "text", F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(2)))).alias("pair"))
    same = Window.partitionBy("side", "kind", "text", "pair").orderBy("pair")
    return pairs.withColumn("pair", F.concat("pair", F.row_number().over(same).cast("string")))


def _meeting_keys(names: DataFrame) -> DataFrame:
    """(side, kind, text, key): two texts of different sides within ``NEAR`` edits share a key."""
    pairs = _letter_pairs(names)
    frequency = pairs.groupBy("kind", "pair").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("side", "kind", "text").orderBy("n", "pair"))
    rare = pairs.join(frequency, ["kind", "pair"]).withColumn("place", place).where(F.col("place") <= 2 * NEAR + 1)
    # Short texts may share no pair at all, so they meet all short ones.
    short = names.where(F.char_length("text") < 3 * NEAR).select("side", "kind", "text", F.lit("").alias("key"))
    return rare.select("side", "kind", "text", F.col("pair").alias("key")).union(short)


def nearest_texts(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """(kind, text, other, distance): for each of ``wanted`` (kind, text) all texts of ``known`` at the smallest edit distance.

    Both tables hold distinct rows. A text whose kind has no known texts gives no row.
    """
    names = wanted.select(F.lit("wanted").alias("side"), "kind", "text").union(known.select(F.lit("known"), "kind", "text"))
    keys = materialize(_meeting_keys(names))
    others = keys.where("side = 'known'").select("kind", "key", F.col("text").alias("other"))
    met = keys.where("side = 'wanted'").drop("side").join(others, ["kind", "key"])
    met = met.where(F.abs(F.char_length("text") - F.char_length("other")) <= NEAR).select("kind", "text", "other").distinct()
    found = met.withColumn("distance", F.levenshtein("text", "other", NEAR)).where("distance >= 0")
    found = materialize(found)

    far = materialize(wanted.join(found, ["kind", "text"], "left_anti"))
    blocks = max(1, far.count() * known.count() // COMPARED)
    dealt = known.select("kind", F.col("text").alias("other"), F.pmod(F.xxhash64("text"), F.lit(blocks)).alias("block"))
    asked = far.select("kind", "text", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    # The best of each block are kept before the blocks meet.
    best = Window.partitionBy("kind", "text", "block").orderBy("distance")
    compared = asked.join(dealt, ["kind", "block"]).withColumn("distance", F.levenshtein("text", "other")).withColumn("rank", F.rank().over(best)).where("rank = 1")
    everything = found.union(compared.select("kind", "text", "other", "distance"))
    overall = F.rank().over(Window.partitionBy("kind", "text").orderBy("distance"))
    return everything.withColumn("rank", overall).where("rank = 1").drop("rank")


def suggestions_from(unmapped: DataFrame, name_master: DataFrame) -> DataFrame:
    """(kind, name, suggestion, id, distance, rows): the master names nearest to each unmapped party or item name.

    Names are compared without outer blanks and A-Z case. All names at the smallest distance are
    listed, however large it is.
    """
    names = unmapped.where(F.col("kind").isin("contacts", "vendors", "items")).withColumn("text", compared_form("name"))
    names = materialize(names)
    masters = resolved_masters(name_master).select(F.col("master_kind").alias("kind"), F.col("name").alias("suggestion"), "id").withColumn("other", compared_form("suggestion"))
    known = masters.select("kind", F.col("other").alias("text")).distinct()
    nearest = nearest_texts(names.select("kind", "text").distinct(), known)
    return names.join(nearest, ["kind", "text"]).join(masters, ["kind", "other"]).select("kind", "name", "suggestion", "id", F.col("distance").cast("int"), "rows")


def unmapped_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The nearest master names for every voucher name that the masters can't resolve."""
    masters = read_table(spark, root, "name_master")
    return suggestions_from(unmapped_from(read_table(spark, root, "voucher_rows"), masters, read_table(spark, root, "tax_treatment")), masters)
