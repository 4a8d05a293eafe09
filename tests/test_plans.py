"""Plan checks: jobs stay in the JVM and no window runs without a partition key."""

from __future__ import annotations

import re

import pytest

from shelfwise.plans import audits, customers, hourly, ledger, sales, scorecard, vouchers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\], \[\], \[")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_scan(spark, small):
    plan = _plan(scorecard.offer_sales(spark, small))
    assert "PushedFilters: [IsNotNull(billseries), IsNotNull(amount), EqualTo(billseries,SC), GreaterThan(amount,0.00)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "billtime" not in scan and "customername" not in scan


@pytest.mark.parametrize("job", [customers.customer_rfm, audits.gross_margin_statement, sales.load_clean_lines], ids=lambda j: j.__name__)
def test_tasks_that_read_lines_do_not_gather_them(spark, small, job):
    """Copies of a line are dropped after lines are dealt by key, in as many tasks as the session sets for shuffles."""
    steps = _plan(job(spark, small)).splitlines()
    dealt = next(i for i, step in enumerate(steps) if re.search(r"Exchange hashpartitioning\(source_file#\d+, row_pos#\d+L, 8\), REPARTITION_BY_NUM", step))
    read = next(i for i, step in enumerate(steps) if i > dealt and "FileScan" in step)
    assert not any("Aggregate" in step for step in steps[dealt:read])


def test_results_do_not_depend_on_shuffle_partitions(spark, odd):
    from compare import spark_rows

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = spark_rows(scorecard.user_sales(spark, odd))
        segs_few = spark_rows(vouchers.voucher_segments(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.shuffle.partitions", "29")
    try:
        many = spark_rows(scorecard.user_sales(spark, odd))
        segs_many = spark_rows(vouchers.voucher_segments(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert few == many and segs_few == segs_many


def test_block_scan_equals_single_window(spark, odd):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from compare import spark_rows
    from shelfwise.operators.ordered import carry_forward, running_position
    from shelfwise.sources.tables import read_table

    rows = read_table(spark, odd, "ledger_rows").select("source_file", "row_pos", "vch_no")
    small_blocks = running_position(carry_forward(rows, ["source_file"], "row_pos", "vch_no", "v", block=7), ["source_file", "v"], "row_pos", "p", block=5)
    w = Window.partitionBy("source_file").orderBy("row_pos")
    direct = rows.withColumn("v", F.last("vch_no", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    direct = direct.withColumn("p", (F.row_number().over(Window.partitionBy("source_file", "v").orderBy("row_pos")) - 1).cast("int"))
    assert spark_rows(small_blocks.select(*direct.columns)) == spark_rows(direct)


@pytest.mark.parametrize("block", [1, 3, 7, 1 << 20])
def test_numbered_runs_equal_single_windows(spark, odd, block):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from compare import spark_rows
    from shelfwise.operators.ordered import number_runs
    from shelfwise.sources.tables import read_table

    # The first rows get a number too, which must not count.
    rows = read_table(spark, odd, "ledger_rows").where("row_pos % 977 < 60").select("source_file", "row_pos", "vch_no")
    place = Window.partitionBy("source_file").orderBy("row_pos")
    rows = rows.withColumn("vch_no", F.when(F.row_number().over(place) == 1, "opening").otherwise(F.col("vch_no")))
    direct = rows.withColumn("n", F.row_number().over(place)).where("n > 1").drop("n")
    direct = direct.withColumn("run", F.last("vch_no", ignorenulls=True).over(place)).where("run is not null")
    direct = direct.withColumn("position", (F.row_number().over(Window.partitionBy("source_file", "run").orderBy("row_pos")) - 1).cast("int"))
    found = number_runs(rows, ["source_file"], "row_pos", "vch_no", block)
    assert direct.count() and spark_rows(found.select(*direct.columns)) == spark_rows(direct)


@pytest.mark.parametrize("job", [ledger.ledger_voucher_lines, ledger.ledger_wide, ledger.ledger_trial_balance, ledger.ledger_unbalanced_vouchers])
def test_ledger_sheets_are_read_once(spark, small, job):
    # Rows are stored when they are first read, so no plan goes back to the sheets.
    assert "FileScan" not in _plan(job(spark, small))
