"""Margin, return and migration audits against DuckDB SQL, and how often reports read the bill lines."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import  spark_rows
from tables import write_tables

from shelfwise.plans import audits, customers, daily, hourly, scorecard


@pytest.mark.parametrize("module, job", [
    (scorecard, scorecard.user_sales), (scorecard, scorecard.sales_scorecard), (scorecard, scorecard.new_customer_chronic_split),
    (customers, customers.repeat_customer_sales), (hourly, hourly.hourly_sales),
], ids=lambda x: getattr(x, "__name__", None))
def test_bill_lines_are_read_once(spark, small, monkeypatch, module, job):
    from shelfwise.session import materialize

    def line_scans(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return sum("Relation [" in node and "salesmanname" in node for node in plan.splitlines())

    scans = []

    def counted(df):
        scans.append(line_scans(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", counted)
    result = job(spark, small)
    assert scans == [1] and line_scans(result) == 0


def test_a_late_header_refreshes_its_month(spark):
    lines = [
        {"source_file": "WS_Apr_2023_Detail.csv", "billdate": "10/4/2023", "billnumber": "A"},
        {"source_file": "WS_May_2023_Detail.csv", "billdate": "10/5/2023", "billnumber": "B"},
    ]
    header = {
        "source_file": "WS_May_2023_Abstract.csv", "alternatestorecode": "2", "storecode": 102, "storename": "Test Store",
        "billdate": "10/4/2023", "billseries": "SC", "billnumber": "A", "customercode": 5001, "new_customer_type": "NEW", "amount": "10.00",
    }
    root = write_tables(spark, sales_detail=lines, sales_abstract=[header])
    report = daily.incremental_report_refresh(spark, root)
    assert spark_rows(report.select("billdate", "newcustbill")) == {("2023-04-10", 1): 1, ("2023-05-10", 0): 1}
    assert report.agg({"report_month": "min"}).first()[0] == dt.date(2023, 4, 1)
