"""File-by-file loading, report refresh and the daily run: stops, reruns and full recomputes."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows
from shelfwise.functions.dates import month_start
from shelfwise.plans import daily
from shelfwise.plans.monthly import MonthlyReports
from shelfwise.plans.sales import clean_headers, load_clean_lines, load_product_attributes
from shelfwise.plans.scorecard import scorecard_lines, scorecard_table
from shelfwise.config import Period
from shelfwise.plans.sql import reference_sql
from shelfwise.sources.tables import read_table


def test_load_survives_stop_and_reload(spark, odd):
    root = tempfile.mkdtemp(prefix="shelfwise-store-")
    raw = read_table(spark, odd, "sales_detail")
    files = daily.dump_files_in_order(raw)
    first = daily.CleanLineStore(spark, root)
    first.load(raw, files[:5])
    resumed = daily.CleanLineStore(spark, root)
    loaded = resumed.load(raw, files)
    assert loaded == files[5:]
    resumed.load(raw, files[2:3], reload=True)
    assert resumed.lines().groupBy("source_file", "row_pos").count().where("count > 1").count() == 0
    assert_same(resumed.totals(), duck(odd), reference_sql("incremental_sales_load"))
    quarantined = spark.read.parquet(resumed.quarantine_path).count()
    assert quarantined == duck(odd).sql(reference_sql("sales_detail_rejects")).fetchall().__len__()


def test_refresh_equals_full_recompute(spark, odd):
    refreshed = daily.incremental_report_refresh(spark, odd)
    clean = load_clean_lines(spark, odd).withColumn("report_month", month_start("billdate"))
    full = scorecard_table(
        scorecard_lines(clean, Period(dt.date(2000, 1, 1), dt.date(2100, 1, 1))),
        clean_headers(read_table(spark, odd, "sales_abstract")),
        load_product_attributes(spark, odd),
        read_table(spark, odd, "allminmax"),
        cohort_scope=("report_month",),
    ).withColumn("report_month", month_start("billdate"))
    cols = full.columns
    assert spark_rows(refreshed.select(*cols)) == spark_rows(full)


def test_monthly_cohort_scope_matches_single_month(spark, odd):
    clean = load_clean_lines(spark, odd).withColumn("report_month", month_start("billdate"))
    headers = clean_headers(read_table(spark, odd, "sales_abstract"))
    attrs = load_product_attributes(spark, odd)
    minmax = read_table(spark, odd, "allminmax")
    may = Period(dt.date(2023, 5, 1), dt.date(2023, 5, 31))
    single = scorecard_table(scorecard_lines(clean, may), headers, attrs, minmax).drop("report_month")
    scoped = scorecard_table(
        scorecard_lines(clean, Period(dt.date(2023, 4, 1), dt.date(2023, 6, 30))), headers, attrs, minmax, cohort_scope=("report_month",)
    ).where(F.col("billdate").between(may.start, may.end))
    assert spark_rows(single) == spark_rows(scoped.select(*single.columns))


def test_daily_rerun_replaces_its_partition(spark, odd):
    out = tempfile.mkdtemp(prefix="shelfwise-daily-")
    run_date = dt.date(2023, 6, 1)
    first = {r.report: r.rows for r in daily.run_daily_reports(spark, odd, run_date, out).collect()}
    again = {r.report: r.rows for r in daily.run_daily_reports(spark, odd, run_date, out).collect()}
    assert first == again and first["scorecard"] > 0 and first["hourly"] > 0
    stored = MonthlyReports(spark, out).read("scorecard")
    assert stored.count() == first["scorecard"] and stored.select("report_year", "report_month").distinct().collect() == [(2023, 5)]
