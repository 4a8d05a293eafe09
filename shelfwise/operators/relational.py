"""Relational building blocks shared by the reports.

* first/last row per key by a source-order column, as one aggregation (partial
  aggregation runs before the shuffle, so a hot key never lands whole in one task);
* membership flags by left join to distinct keys;
* a dense grid of dimension values without a cartesian join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_order(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of ``cols`` from the row with the smallest ``order_col``.

    Implemented as ``min(struct(order, cols...))`` so the work is a hash aggregation with a
    map-side partial step, not a sort of every key's rows.
    """
    packed = F.min(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in cols])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_first")[c].alias(c) for c in cols])


def last_by_order(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str]) -> DataFrame:
    """One row per ``keys`` taken from the row with the largest ``order_col``."""
    packed = F.max(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in cols])).alias("_last")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_last")[c].alias(c) for c in cols])


def flag_members(df: DataFrame, members: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's ``keys`` occur in ``members``.

    ``members`` is reduced to its distinct keys first, so repeated list rows never multiply
    the fact rows. Null keys never match.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    distinct_keys = members.select(*keys).where(present).distinct().withColumn(flag, F.lit(True))
    return df.join(distinct_keys, on=list(keys), how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def bounded_values(values: DataFrame, col: str, max_values: int) -> Column:
    """A scalar subquery: all distinct values of ``col`` as one array, checked to be small.

    Used to span a dimension with a bounded number of members (stores, hour buckets)
    across every row of another; the query fails rather than silently growing past
    ``max_values``.
    """
    arr = values.agg(F.array_sort(F.collect_set(col)).alias("_vals")).scalar()
    return F.when(F.size(arr) <= max_values, arr).otherwise(
        F.raise_error(F.lit(f"more than {max_values} distinct values of {col}"))
    )
