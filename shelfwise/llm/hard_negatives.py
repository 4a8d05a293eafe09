"""Hard negatives for contrastive training: close rows of another label, found exactly with R-trees.

1. Rows are packed into R-trees, each in memory while a task reads its rows: sorted and tiled by
   one coordinate after another, then cut into leaves with the least and largest value of each
   coordinate.
2. For a query, the sum over coordinates of the least and largest products gives an interval
   that holds the inner product with every row below a box. A queue opens boxes from the
   highest bound down; it skips those whose interval lies outside the query's score window or
   whose highest score is below the k-th one found.
3. Queries go to all trees in blocks of bounded size. Each task returns its best k, and the best of
   these are the best of all rows.

A first search finds each anchor's positives, a second one the negatives within a window of
scores below each positive.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfwise.llm.best import Leaders
from shelfwise.llm.storage import bounded_blocks, stored

POSITIVES = NEGATIVES = 5
# A negative scores at least this share, in percent, of the positive's score.
CLOSE = 80
# Embeddings are compared as whole numbers of this fraction; larger components than MOST stop the job.
SCALE, MOST = 256, 1 << 20
# Rows in a leaf, boxes below a node, and rows of a tree.
LEAF, FANOUT, TREE = 128, 8, 1 << 16
# Queries that descend a tree together, and queries sent to all trees at once.
TOGETHER, SENT = 512, 1 << 14


class BoxTree:
    """A packed R-tree over whole-number vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        leaves = -(-len(ids) // LEAF)
        order, tiles = np.arange(len(ids)), 1
        # Each coordinate, widest first, cuts every tile into four.
        for c in np.argsort(-vectors.var(axis=0), kind="stable"):
            if tiles >= leaves:
                break
            order = order[np.lexsort((vectors[order, c], np.arange(len(ids)) * tiles // len(ids)))]
            tiles *= 4
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF)
        # (least, largest) values of each box, leaves first; a node covers FANOUT boxes of the level before.
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > FANOUT:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, ids: np.ndarray, vectors: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, found: Leaders) -> int:
        """Add the best rows for each query to ``found``; returns how many leaves were opened.

        ``wanted`` (queries, labels) tells which labels may answer, -1 standing for the last column;
        a row with a query's own id never does.
        """
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        queue: list[tuple] = []

        def push(level: int, first: int, last: int) -> None:
            least, largest = (side[first:last] for side in self.levels[level])
            highest, lowest = up @ largest.T + down @ least.T, up @ least.T + down @ largest.T
            for i in range(last - first):
                heapq.heappush(queue, (-highest[:, i].max(), level, first + i, highest[:, i], lowest[:, i]))

        push(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        opened = 0
        while queue:
            _, level, box, highest, lowest = heapq.heappop(queue)
            asking = np.flatnonzero((highest >= np.maximum(found.least, low)) & (lowest <= high))
            if not len(asking):
                continue
            if level:
                push(level - 1, box * FANOUT, min((box + 1) * FANOUT, len(self.levels[level - 1][0])))
                continue
            opened += 1
            own = slice(box * LEAF, (box + 1) * LEAF)
            score = vectors[asking] @ self.vectors[own].T
            good = (score >= np.maximum(found.least, low)[asking, None]) & (score <= high[asking, None]) & wanted[asking][:, self.labels[own]]
            good &= ids[asking, None] != self.ids[own]
            query, row = np.nonzero(good)
            found.add(asking[query], self.ids[own][row], score[query, row].astype(np.int64))
        return opened


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _trees(batches: Iterator[pa.RecordBatch], width: int, numbers: dict) -> Iterator[BoxTree]:
    held, rows = [], 0

    def packed() -> BoxTree:
        widest = max(v.shape[1] for _, _, v in held)
        vectors = np.concatenate([np.pad(v, ((0, 0), (0, widest - v.shape[1]))) for _, _, v in held])
        return BoxTree(np.concatenate([i for i, _, _ in held]), np.concatenate([n for _, n, _ in held]), vectors)

    for batch in batches:
        if not batch.num_rows:
            continue
        labels = np.array([numbers.get(label, -1) for label in batch.column(1).to_pylist()])
        held.append((batch.column(0).to_numpy(), labels, _vectors(batch.column(2), width)))
        rows += batch.num_rows
        if rows >= TREE:
            yield packed()
            held, rows = [], 0
    if held:
        yield packed()


def _asked(queries: list[Row], same: bool, k: int):
    """Search the trees of a task for the best ``k`` rows of each query's own label, or of all others."""
    numbers = {label: i for i, label in enumerate(sorted({q["label"] for q in queries}))}
    width = max(len(q["vector"]) for q in queries)
    vectors = np.array([q["vector"] + [0] * (width - len(q["vector"])) for q in queries], float).reshape(len(queries), width)
    ids = np.array([q["vec_id"] for q in queries])
    low, high = (np.array([q[side] for q in queries], float) for side in ("low", "high"))
    own = np.array([numbers[q["label"]] for q in queries])
    positive = [(q["positive_id"], q["positive_score"]) for q in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [slice(at, at + TOGETHER) for at in range(0, len(ids), TOGETHER)]
        found = [Leaders(len(ids[part]), k) for part in parts]
        for tree in _trees(batches, width, numbers):
            for part, leaders in zip(parts, found):
                asked = np.pad(vectors[part], ((0, 0), (0, tree.vectors.shape[1] - width)))
                wanted = (np.arange(len(numbers) + 1) == own[part, None]) == same
                tree.search(ids[part], asked, wanted, low[part], high[part], leaders)
        for part, leaders in zip(parts, found):
            of = [positive[g] for g in leaders.group + part.start]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[part][leaders.group]), pa.array([p for p, _ in of], pa.int64()), pa.array([s for _, s in of], pa.int64()),
                    pa.array(leaders.ids), pa.array(leaders.score),
                ],
                names=["vec_id", "positive_id", "positive_score", "found_id", "score"],
            )

    return run


def _search(rows: DataFrame, queries: DataFrame, same: bool, k: int) -> DataFrame:
    """(vec_id, positive_id, positive_score, found_id, score, rank): the best ``k`` of ``rows`` for each query."""
    schema = "vec_id long, positive_id long, positive_score long, found_id long, score long"
    found = rows.sparkSession.createDataFrame([], schema)
    for block in bounded_blocks(queries, SENT):
        found = found.union(stored(rows.mapInArrow(_asked(block, same, k), schema), "neighbours"))
    rank = F.row_number().over(Window.partitionBy("vec_id", "positive_id", "positive_score").orderBy(F.col("score").desc(), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def whole_vectors(rows: DataFrame, anchors: Column) -> DataFrame:
    """(vec_id, label, vector, anchor) of the rows that take part, each component as a whole number of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * SCALE)
        return F.when(F.abs(scaled) <= MOST, scaled).otherwise(F.raise_error(F.lit("an embedding has a component too large to compare exactly"))).cast("int")

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.transform("embedding", whole).alias("vector"), anchors.alias("anchor"))


def mine_negatives(rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each row that ``anchors`` selects.

    An anchor's positives are the best other rows of its label by inner product. The negatives of
    a positive are the best rows of other labels that score 80 to 100 % of it; a positive with
    a negative score has none. Of equal scores the smaller ``vec_id`` comes first. Rows with a
    null id, label or vector, or with a component that is null or not finite, take no part; a
    shorter vector counts as ending in zeros. Rows that repeat an id are answers of their own but
    never answer each other, and as an anchor such an id counts once, with its least row.
    """
    held = stored(whole_vectors(rows, anchors), "whole_vectors")
    asked = held.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    asked, held = stored(asked, "anchors"), held.drop("anchor")
    nothing, most = F.lit(None).cast("long"), F.lit(float("inf"))
    anyone = asked.select("*", nothing.alias("positive_id"), nothing.alias("positive_score"), (-most).alias("low"), most.alias("high"))
    best = _search(held, anyone, True, positives).select("vec_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))

    low, high = F.ceil(F.col("positive_score") * CLOSE / 100).cast("double"), F.col("positive_score").cast("double")
    windows = stored(asked.join(best.distinct(), "vec_id").select("*", low.alias("low"), high.alias("high")), "score_windows")
    return _search(held, windows, False, negatives).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
