"""Order-dependent operators that stay parallel when one file or key is huge.

Exports are sequences: a voucher's line rows follow its header, a ledger row continues
the voucher above it. A plain window ``partitionBy(file).orderBy(row_pos)`` would put a
whole file into one task, so a file holding a third of all rows would serialise the job.
These operators scan in two levels instead: rows are cut into fixed-size position blocks,
each block is scanned on its own, and a small per-block summary (one row per block)
supplies what flows in from earlier blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

# Rows per position block; a block is the unit of one in-task scan.
DEFAULT_BLOCK = 1 << 20


def _block(order_col: str, block: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block)).cast("bigint")


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where null keys match each other (a null partition is a partition)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, on=cond, how="left").drop(*[f"_r_{k}" for k in keys])


def number_runs(df: DataFrame, partition_cols: Sequence[str], order_col: str, value_col: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Each row after the first of its partition, with ``run`` and ``position``.

    ``run`` is the last non-null ``value_col`` at or before the row, not counting the first row;
    rows before any are left out. ``position`` is the row's 0-based rank among the partition's
    rows of the same run value, separate stretches counted as one. The same as
    ``carry_forward`` and ``running_position`` in turn, but the rows are shuffled and stored once:
    what follows reads small summaries of the stored blocks.
    """
    parts = list(partition_cols)
    here = Window.partitionBy(*parts, "_blk").orderBy(order_col)
    so_far = here.rowsBetween(Window.unboundedPreceding, 0)
    blocks = df.withColumn("_blk", _block(order_col, block))
    # The first row of a block may be that of the partition, so its value is kept apart.
    blocks = blocks.withColumn("_first", F.row_number().over(here) == 1)
    later = F.when(~F.col("_first"), F.col(value_col))
    scanned = materialize(blocks.withColumn("_local", F.last(later, ignorenulls=True).over(so_far)))

    summary = scanned.groupBy(*parts, "_blk").agg(
        F.max_by("_local", order_col).alias("_last"), F.max(F.when(F.col("_first"), F.struct(F.col(value_col).alias("v")))).alias("_opening")
    )
    earlier = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.row_number().over(Window.partitionBy(*parts).orderBy("_blk")) == 1
    summary = summary.withColumn("_starts", starts).withColumn("_opening", F.when(~F.col("_starts"), F.col("_opening")["v"]))
    incoming = F.last(F.coalesce("_last", "_opening"), ignorenulls=True).over(earlier)
    summary = summary.select(*parts, "_blk", "_starts", F.coalesce("_opening", incoming).alias("_incoming"))
    named = _join_null_safe(scanned, summary, [*parts, "_blk"]).where(~(F.col("_first") & F.col("_starts")))
    named = named.withColumn("run", F.coalesce("_local", "_incoming")).where(F.col("run").isNotNull())

    sizes = named.groupBy(*parts, "run", "_blk").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*parts, "run").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, "run", "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy(*parts, "_blk", "run").orderBy(order_col)) - 1
    placed = _join_null_safe(named.withColumn("_rank", rank), offsets, [*parts, "run", "_blk"])
    return placed.withColumn("position", (F.col("_offset") + F.col("_rank")).cast("int")).drop("_blk", "_first", "_local", "_starts", "_incoming", "_rank", "_offset")


def carry_forward(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` at or before each row, per partition.

    Equivalent to ``last(value, ignorenulls) over (partition by ... order by order_col)``
    but scanned block by block, so no task holds more than ``block`` rows of one partition.
    """
    parts = list(partition_cols)
    with_block = df.withColumn("_blk", _block(order_col, block))
    local = Window.partitionBy(*parts, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    scanned = with_block.withColumn("_local", F.last(value_col, ignorenulls=True).over(local))

    summary = with_block.groupBy(*parts, "_blk").agg(
        F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col(order_col))).alias("_blk_last")
    )
    earlier = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    incoming = summary.select(*parts, "_blk", F.last("_blk_last", ignorenulls=True).over(earlier).alias("_incoming"))

    return (
        _join_null_safe(scanned, incoming, [*parts, "_blk"])
        .withColumn(out_col, F.coalesce(F.col("_local"), F.col("_incoming")))
        .drop("_blk", "_local", "_incoming")
    )


def running_position(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    out_col: str,
    block: int = DEFAULT_BLOCK,
    block_col: str | None = None,
) -> DataFrame:
    """Add ``out_col``: 0-based rank of each row by ``order_col`` within its partition.

    Same result as ``row_number() - 1``; counted per block and offset by the sizes of the
    partition's earlier blocks. Blocks are ``order_col // block``, or the values of
    ``block_col`` when given (for example the byte offset of a file split), in which case
    rows are ordered by ``(block_col, order_col)``.
    """
    parts = list(partition_cols)
    blk = F.col(block_col) if block_col else _block(order_col, block)
    with_block = df.withColumn("_blk", blk)
    local = Window.partitionBy(*parts, "_blk").orderBy(order_col)
    numbered = with_block.withColumn("_local", F.row_number().over(local) - 1)

    sizes = with_block.groupBy(*parts, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, "_blk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))

    return (
        _join_null_safe(numbered, offsets, [*parts, "_blk"])
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_blk", "_local", "_offset")
    )


def collect_in_order(order: Column | str, value: Column) -> Column:
    """Aggregate: the values of a group as an array sorted by ``order``, nulls kept.

    ``collect_list`` alone keeps no order and drops null values; collecting
    ``struct(order, value)`` keeps both, and sorting the structs restores the order.
    """
    o = F.col(order) if isinstance(order, str) else order
    pairs = F.array_sort(F.collect_list(F.struct(o.alias("o"), value.alias("v"))))
    return F.transform(pairs, lambda p: p["v"])
