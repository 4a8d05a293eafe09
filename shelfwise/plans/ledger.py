"""Ledger sheets: voucher lines, the wide one-row-per-voucher table, balances.

A ledger sheet lists a voucher's first row with its date, type and number and the
continuation rows with only particulars and an amount. Rows are attached to the nearest
numbered row above them (a block-wise carry-forward, so one huge sheet still scans in
parallel), and a number that appears again later in the sheet continues its voucher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_start
from shelfwise.operators.ordered import collect_in_order, number_runs
from shelfwise.operators.relational import first_by_order
from shelfwise.session import materialize
from shelfwise.sources.tables import read_table

VOUCHER = ["source_file", "vch_no"]
WIDE_FIELDS = ["particulars", "vch_type", "debit", "credit", "vch_date"]


def voucher_lines_from(rows: DataFrame) -> DataFrame:
    """Every data row with its voucher number and 0-based position within the voucher.

    Of the sheet's other columns, those that ``rows`` has are kept.
    """
    # The first row of a sheet is no data.
    kept = [c for c in ("vch_date", "particulars", "vch_type", "debit", "credit") if c in rows.columns]
    return number_runs(rows, ["source_file"], "row_pos", "vch_no").select("source_file", F.col("run").alias("vch_no"), "position", "row_pos", *kept)


def ledger_wide_from(lines: DataFrame, width: int | None = None) -> DataFrame:
    """One row per voucher with ``particulars_0``, ``vch_type_0``, ``debit_0`` ... columns.

    ``width`` is the number of positional columns per field; by default the length of the
    longest voucher (one small aggregate), so every voucher is padded with nulls to it. A
    voucher with more lines than a given ``width`` fails the query, as lines would be lost.
    """
    if width is None:
        width = lines.agg(F.max("position")).first()[0]
        width = 0 if width is None else width + 1
    grouped = lines.groupBy(*VOUCHER).agg(
        collect_in_order("position", F.struct(*[F.col(f) for f in WIDE_FIELDS])).alias("rows")
    )
    too_long = F.raise_error(F.concat(F.lit(f"more than {width} lines in voucher "), F.coalesce("vch_no", F.lit("null"))))
    grouped = grouped.withColumn("rows", F.when(F.size("rows") <= width, F.col("rows")).otherwise(too_long))
    cols = [F.get(F.col("rows"), i)[f].alias(f"{f}_{i}") for f in WIDE_FIELDS for i in range(width)]
    return grouped.select(*VOUCHER, *cols)


def trial_balance_from(lines: DataFrame) -> DataFrame:
    """Monthly debit and credit per account; a row's month is its voucher's first-row date."""
    dated = first_by_order(lines, VOUCHER, "position", ["vch_date"]).withColumnRenamed("vch_date", "voucher_date")
    joined = lines.join(dated, on=VOUCHER, how="left")
    return joined.groupBy(month_start("voucher_date").alias("month"), "particulars").agg(
        F.sum(F.coalesce(F.col("debit"), F.lit(0))).cast("decimal(28,2)").alias("debit"),
        F.sum(F.coalesce(F.col("credit"), F.lit(0))).cast("decimal(28,2)").alias("credit"),
        F.count(F.lit(1)).alias("lines"),
    )


def unbalanced_from(lines: DataFrame) -> DataFrame:
    sums = lines.groupBy(*VOUCHER).agg(
        F.sum(F.coalesce(F.col("debit"), F.lit(0))).cast("decimal(28,2)").alias("debit"),
        F.sum(F.coalesce(F.col("credit"), F.lit(0))).cast("decimal(28,2)").alias("credit"),
    )
    return sums.where(F.col("debit") != F.col("credit")).withColumn(
        "difference", (F.col("debit") - F.col("credit")).cast("decimal(28,2)")
    )


def load_voucher_lines(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    rows = read_table(spark, root, "ledger_rows")
    return voucher_lines_from(rows.select("source_file", "row_pos", "vch_no", *columns) if columns else rows)


def ledger_voucher_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger row with its voucher number and position, separate runs merged."""
    return load_voucher_lines(spark, root)


def ledger_wide(spark: SparkSession, root: str, width: int | None = None) -> DataFrame:
    """One wide row per voucher, padded to the longest voucher."""
    lines = load_voucher_lines(spark, root)
    # Finding the longest voucher and spreading the lines both read them.
    return ledger_wide_from(materialize(lines) if width is None else lines, width)


def ledger_trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly debit and credit totals per ledger account."""
    return trial_balance_from(load_voucher_lines(spark, root, "vch_date", "particulars", "debit", "credit"))


def ledger_unbalanced_vouchers(spark: SparkSession, root: str) -> DataFrame:
    """Vouchers whose debits and credits differ."""
    return unbalanced_from(load_voucher_lines(spark, root, "debit", "credit"))
