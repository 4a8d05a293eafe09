"""Voucher exports: row roles, master-name resolution and duplicate document numbers.

``segments`` gives every exported row its role (title, total, header, line, orphan) and
the position of the header it belongs to. The nearest preceding header is found with the
block-wise carry-forward, so a very large export file is still scanned in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.ordered import carry_forward
from shelfwise.operators.relational import last_by_order
from shelfwise.plans.layouts import LAYOUTS, Layout
from shelfwise.sources.tables import read_table

GRAND_TOTAL = "Grand Total"


def layout_name(source_file: Column | str = "source_file") -> Column:
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.substring_index(c, "/", 1)


def per_layout(values: dict[str, object], layout: Column | None = None) -> Column:
    """A column holding ``values[layout]`` for each row's layout (null when absent)."""
    layout = layout if layout is not None else F.col("layout")
    pairs = [x for k, v in values.items() if v is not None for x in (F.lit(k), F.lit(v))]
    if not pairs:
        return F.lit(None)
    return F.try_element_at(F.create_map(*pairs), layout)


def cell(index: Column | int) -> Column:
    """0-based cell of the row's ``cells`` array; null when the row is shorter."""
    idx = F.lit(index) if isinstance(index, int) else index
    return F.get(F.col("cells"), idx)


def non_empty(c: Column) -> Column:
    return F.coalesce(c != "", F.lit(False))


def rows_of_layouts(rows: DataFrame, layouts: Iterable[Layout]) -> DataFrame:
    """Rows of the given layouts only; the prefix test is pushed into the Parquet scan."""
    cond = F.lit(False)
    for lay in layouts:
        cond = cond | F.col("source_file").startswith(f"{lay.name}/")
    return rows.where(cond).withColumn("layout", layout_name())


def segments(rows: DataFrame, layouts: Iterable[Layout] | None = None) -> DataFrame:
    """Each row with ``layout``, ``role`` and ``header_pos`` (plus its cells)."""
    layouts = list(layouts) if layouts is not None else list(LAYOUTS.values())
    r = rows_of_layouts(rows, layouts)
    first = r.groupBy("source_file").agg(F.min("row_pos").alias("first_pos"))
    r = r.join(first, on="source_file", how="left")
    titled = [lay.name for lay in layouts if lay.title_row]
    headerless = [lay.name for lay in layouts if lay.marker is None]
    marker = per_layout({lay.name: lay.marker for lay in layouts})
    role0 = (
        F.when(F.col("layout").isin(titled) & (F.col("row_pos") == F.col("first_pos")), F.lit("title"))
        .when(F.coalesce(cell(1) == GRAND_TOTAL, F.lit(False)), F.lit("total"))
        .when(F.col("layout").isin(headerless), F.lit("header"))
        .when(non_empty(cell(marker)), F.lit("header"))
    )
    r = r.withColumn("role0", role0).withColumn("own_header", F.when(F.col("role0") == "header", F.col("row_pos")))
    r = carry_forward(r, ["source_file"], "row_pos", "own_header", "carried")
    role = F.coalesce(F.col("role0"), F.when(F.col("carried").isNotNull(), F.lit("line")).otherwise(F.lit("orphan")))
    return r.withColumn("role", role).select(
        "source_file",
        "row_pos",
        "layout",
        "role",
        F.when(F.col("role").isin("header", "line"), F.col("carried")).alias("header_pos"),
        "cells",
    )


def resolved_masters(name_master: DataFrame) -> DataFrame:
    """One id per (master_kind, name): the last listed row wins; ``rows`` counts the listings."""
    last = last_by_order(name_master, ["master_kind", "name"], "row_pos", ["id"])
    counts = name_master.groupBy("master_kind", "name").agg(F.count(F.lit(1)).alias("rows"))
    return last.join(counts, on=["master_kind", "name"])


def resolved_treatments(tax_treatment: DataFrame) -> DataFrame:
    """One treatment per party name: the row with the highest row_pos."""
    return last_by_order(tax_treatment, ["name"], "row_pos", ["treatment"])


def duplicate_numbers_from(seg: DataFrame) -> DataFrame:
    number = cell(per_layout({name: lay.number for name, lay in LAYOUTS.items()}))
    headers = seg.where(F.col("role") == "header").select("layout", number.alias("number"), "source_file")
    return (
        headers.groupBy("layout", "number")
        .agg(F.count(F.lit(1)).alias("headers"), F.count_distinct("source_file").alias("files"))
        .where(F.col("headers") > 1)
    )


# -- jobs over a folder of tables -------------------------------------------------------


def voucher_segments(spark: SparkSession, root: str) -> DataFrame:
    """Role and owning header of every exported voucher row."""
    return segments(read_table(spark, root, "voucher_rows")).drop("cells")


def resolve_master_ids(spark: SparkSession, root: str) -> DataFrame:
    """One id per master name, the last listed row winning."""
    return resolved_masters(read_table(spark, root, "name_master")).select("master_kind", "name", "id", "rows")


def duplicate_document_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Document numbers used by more than one header within a layout."""
    return duplicate_numbers_from(segments(read_table(spark, root, "voucher_rows")))
