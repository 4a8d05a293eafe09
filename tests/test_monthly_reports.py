"""Monthly reports from repeated dumps: stops, repeats and the sums of each month's last dump."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.plans import monthly
from shelfwise.session import run_folder


def test_a_stop_between_two_reports_leaves_the_month_as_it_was(spark):
    store = monthly.MonthlyReports(spark, run_folder(spark, "monthly_stop"))
    old, new = (spark.createDataFrame([(day, 10)] * day, "day int, amount int") for day in (1, 2))
    broken = new.select("day", monthly.F.raise_error(monthly.F.lit("stopped")).cast("int").alias("amount"))
    store.replace({"returns": old, "hourly": old}, 2023, 5, dt.date(2023, 5, 2))
    store.replace({"returns": old, "hourly": old}, 2023, 4, dt.date(2023, 5, 1))
    with pytest.raises(Exception, match="stopped"):
        store.replace({"returns": new, "hourly": broken}, 2023, 5, dt.date(2023, 5, 3))
    assert {r.run_day.day for r in store.current().collect()} == {1, 2} and store.read("returns").count() == 2
    store.replace({"returns": new, "hourly": new.limit(0)}, 2023, 5, dt.date(2023, 5, 3))
    rows = {(r.report, r.month): (r.run_day.day, r.rows, int(r.amount)) for r in store.current().collect()}
    assert rows == {("returns", 5): (3, 2, 20), ("hourly", 5): (3, 0, 0), ("returns", 4): (1, 1, 10), ("hourly", 4): (1, 1, 10)}
    assert store.read("returns").count() == 3 and store.read("hourly").count() == 1


def test_records_of_a_dump_are_checked_in_one_pass(spark, odd):
    work, dumps = run_folder(spark, "monthly_pass"), monthly.read_table(spark, odd, "dump_lines")
    store = monthly.MonthlyReports(spark, run_folder(spark, "monthly_pass_reports"))
    earlier = monthly.clean_lines(monthly.read_table(spark, odd, "sales_detail"), monthly.VISIT_COLUMNS).select(monthly.VISIT_COLUMNS)
    dump = monthly.dumps_in_order(dumps)[0]
    attributes, minmax = monthly.load_product_attributes(spark, odd), monthly.read_table(spark, odd, "allminmax")
    monthly.run_dump(store, dumps, dump, earlier, attributes, minmax, work)
    folder = f"{work}/{dump.run_day:%Y%m%d}_{dump.delivery}"
    checked = spark.read.parquet(f"{folder}/checked/lines")
    assert checked.where("reason is null").count() == spark.read.parquet(f"{folder}/lines").count() > 0
