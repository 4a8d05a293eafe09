"""Connected components by contraction, for graphs of any size and shape.

In each pass every node points to its smallest neighbour (or itself), pointers are followed
to their roots by doubling, and the links are redrawn between roots. Only local minima
remain, so the graph shrinks at least by half per pass, and stars shrink to one node at once.
Every step is a join or a grouped minimum: no group of links is ever gathered in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def _roots(links: DataFrame) -> DataFrame:
    """(node, root): each node's pointer to its smallest neighbour, followed to the end."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    pointers = both.groupBy("node").agg(F.min("other").alias("_least"))
    pointers = stored(pointers.select("node", F.least("node", "_least").alias("root")), "pointers")
    while True:
        ahead = pointers.select(F.col("node").alias("root"), F.col("root").alias("_next"))
        jumped = stored(
            pointers.join(ahead, "root").select("node", F.col("_next").alias("root"), (F.col("_next") != F.col("root")).alias("moved")),
            "pointers",
        )
        pointers = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return pointers


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b): the smallest node that it reaches.

    Repeated links, links in both directions and links of a node with itself are allowed;
    links with a null end are ignored. Without links the result is empty.
    """
    links = links.where("a is not null and b is not null")
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = None
    while not links.isEmpty():
        roots = _roots(links)
        if found is None:
            found = roots.withColumnRenamed("root", "component")
        else:
            later = roots.select(F.col("node").alias("component"), "root")
            found = found.join(later, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
        ends_a = roots.select(F.col("node").alias("a"), F.col("root").alias("_ra"))
        ends_b = roots.select(F.col("node").alias("b"), F.col("root").alias("_rb"))
        redrawn = links.join(ends_a, "a").join(ends_b, "b").where("_ra <> _rb")
        links = stored(redrawn.select(F.least("_ra", "_rb").alias("a"), F.greatest("_ra", "_rb").alias("b")).distinct(), "links")
    if found is None:
        return alone.distinct()
    return found.union(alone).groupBy("node").agg(F.min("component").alias("component"))


def deal_pairs(clusters: DataFrame, block: int) -> DataFrame:
    """Deal members of ``clusters`` (node, component) out to tasks so that all pairs of a cluster meet.

    Returns (node, component, place, lo, hi); rows with equal (place, lo, hi) belong together,
    ``2 * block`` or so of them. Small clusters share a task. In a larger one, each member meets every block
    once, so no task holds a whole large cluster.
    """
    sizes = stored(clusters.groupBy("component").agg(F.count("*").alias("members")), "cluster_sizes")
    small = sizes.where(F.col("members") <= block).agg(F.sum("members")).first()[0] or 0
    packs = max(1, small // (block // 2))
    members = clusters.join(sizes, "component").withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
    alone = members.where("blocks = 1").select(
        "node", "component", F.pmod(F.xxhash64("component"), F.lit(packs)).alias("place"), F.lit(-1).alias("lo"), F.lit(-1).alias("hi")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = members.where("blocks > 1").select("node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    spread = spread.select("node", "component", F.col("component").alias("place"), F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
    return stored(alone.union(spread), "dealt")


def least_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row that it reaches."""
    n = len(linked)
    label = np.arange(n)
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1, initial=n))
        least = least[least]
        if (least == label).all():
            return label
        label = least
