"""Stored tables after stops, reruns, corrections and empty results; inputs beyond former limits."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import spark_rows
from tables import LINE_DEFAULTS, rows_for

from shelfwise.plans import customers, daily, ledger, stock
from shelfwise.session import run_folder
from shelfwise.sources.sinks import write_period_partitioned
from shelfwise.sources.tables import SCHEMAS, read_table
from shelfwise.streaming.dumps import StreamedLines, dump_stream


def _lines(spark, records):
    return spark.createDataFrame(rows_for("sales_detail", records, LINE_DEFAULTS), SCHEMAS["sales_detail"])


def test_a_much_older_dump_still_lands(spark):
    root = run_folder(spark, "late_dump")
    store = StreamedLines(spark, f"{root}/landed")
    for month, date in (("Dec_2023", "5/12/2023"), ("Jan_2023", "5/1/2023"), ("unnamed", "x")):
        record = {"source_file": f"WS_{month}_Detail.csv", "row_pos": 1, "billdate": date}
        _lines(spark, [record, record]).write.parquet(f"{root}/incoming/{month}")
        store.run(dump_stream(spark, f"{root}/incoming/*"))
    assert store.lines().count() == 2
    assert spark.read.parquet(f"{root}/landed/quarantine").count() == 1


def test_a_reload_replaces_rows_that_are_gone(spark):
    store = daily.CleanLineStore(spark, run_folder(spark, "reload"))
    name = "WS_May_2023_Detail.csv"
    store.load(_lines(spark, [{"source_file": name, "row_pos": 1, "billdate": "30/2/2023"}]), [name])
    assert spark.read.parquet(store.quarantine_path).count() == 1
    store.load(_lines(spark, [{"source_file": name, "row_pos": 1, "billdate": "3/2/2023"}]), [name], reload=True)
    assert spark.read.parquet(store.quarantine_path).count() == 0 and store.lines().count() == 1


def test_an_empty_report_replaces_its_period(spark):
    root = run_folder(spark, "period")
    report = spark.createDataFrame([(1, dt.date(2023, 5, 1))], "n int, month date")
    for df in (report, report.limit(0)):
        write_period_partitioned(df, root, dt.date(2023, 6, 1))
    stored = spark.read.parquet(root)
    assert stored.count() == 0 and dict(stored.dtypes)["month"] == "date"


def test_stock_merge_goes_on_after_a_stop(spark, small):
    table = stock.CurrentStockTable(spark, run_folder(spark, "stock_stop"))
    snapshots = read_table(spark, small, "stock")
    first, second = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").limit(2).collect()]
    table.merge(snapshots.where(snapshots.snapshot_date == first), first)
    record, table.ledger_path = table.ledger_path, "/dev/null/no"  # stops between the version and its record
    with pytest.raises(Exception):
        table.merge(snapshots.where(snapshots.snapshot_date == second), second)
    table.ledger_path = record
    table.merge(snapshots.where(snapshots.snapshot_date == second), second)
    assert {r.snapshot_date for r in table._ledger()} == {first, second}


def test_customer_dimension_can_be_merged_again(spark, small):
    table = run_folder(spark, "dimension")
    once = spark_rows(customers.customer_dimension_merge(spark, small, table))
    assert spark_rows(customers.customer_dimension_merge(spark, small, table)) == once


def test_wide_ledger_refuses_to_lose_lines(spark, small):
    lines = ledger.ledger_voucher_lines(spark, small)
    with pytest.raises(Exception, match="more than 1 lines"):
        ledger.ledger_wide_from(lines, width=1).collect()
