"""Stored tables: layout of the clean table, and merges that are safe to repeat."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from shelfwise.plans import customers, sales, stock
from shelfwise.plans.sales import load_clean_lines
from shelfwise.sources.tables import read_table


def test_clean_table_is_stored_by_bill_month_with_quarantine(spark, odd):
    out = tempfile.mkdtemp(prefix="shelfwise-clean-") + "/run"
    stored = sales.clean_sales_detail(spark, odd, out=out)
    months = sorted(p for p in os.listdir(f"{out}/clean_lines") if p.startswith("bill_month="))
    assert months and all(len(p) == len("bill_month=2023-01-01") for p in months)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == sales.sales_detail_rejects(spark, odd).count()
    distinct = read_table(spark, odd, "sales_detail").select("source_file", "row_pos").distinct().count()
    assert stored.count() + quarantine.count() == distinct


def test_stock_merge_is_idempotent_and_newest_wins(spark, odd):
    raw = read_table(spark, odd, "stock")
    dates = [r[0] for r in raw.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    root = tempfile.mkdtemp(prefix="shelfwise-stock-")
    table = stock.CurrentStockTable(spark, root)
    for d in dates:
        table.merge(raw.where(F.col("snapshot_date") == d), d)
    once = spark_rows(table.table())
    again = stock.CurrentStockTable(spark, root)
    again.merge(raw.where(F.col("snapshot_date") == dates[-1]), dates[-1])
    assert spark_rows(again.table()) == once
    fresh = stock.CurrentStockTable(spark, tempfile.mkdtemp(prefix="shelfwise-stock-"))
    for d in reversed(dates):
        fresh.merge(raw.where(F.col("snapshot_date") == d), d)
    assert spark_rows(fresh.table()) == once


def test_customer_month_merge_rerun_changes_nothing(spark, odd):
    table = tempfile.mkdtemp(prefix="shelfwise-cust-") + "/partials"
    clean = load_clean_lines(spark, odd)
    months = [dt.date(2023, m, 1) for m in (1, 2, 3)]
    for m in months:
        customers.merge_customer_month(spark, clean, m, table)
    first = spark_rows(customers.customer_dimension_from_partials(spark.read.parquet(table)))
    customers.merge_customer_month(spark, clean, months[1], table)
    assert spark_rows(customers.customer_dimension_from_partials(spark.read.parquet(table))) == first
