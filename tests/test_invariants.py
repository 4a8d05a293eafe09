"""Invariants: enrichment keeps rows and totals; every voucher header is emitted once or rejected."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shelfwise.config import Period
from shelfwise.plans.sales import load_clean_headers, load_clean_lines, load_product_attributes
from shelfwise.plans.scorecard import bill_sums, scorecard_lines, with_cohort_measures, with_new_customer_flag, with_product_attributes
from shelfwise.sources.tables import read_table


def test_enrichment_keeps_rows_and_amount(spark, odd):
    lines = scorecard_lines(load_clean_lines(spark, odd), Period(dt.date(2022, 1, 1), dt.date(2023, 12, 31)))
    attributes, headers = load_product_attributes(spark, odd), load_clean_headers(spark, odd)
    enriched = with_new_customer_flag(with_product_attributes(lines, attributes), headers)
    before = lines.agg(F.count(F.lit(1)), F.sum("amount")).first()
    after = enriched.agg(F.count(F.lit(1)), F.sum("amount")).first()
    assert tuple(before) == tuple(after)
    bills = bill_sums(lines, headers, attributes)
    marked = with_cohort_measures(bills)
    assert marked.count() == bills.count()
    assert marked.agg(F.sum("amount")).first()[0] == before[1]


def test_command_line_runs_a_job(spark, small):
    from shelfwise.__main__ import main

    out = tempfile.mkdtemp(prefix="shelfwise-cli-") + "/result"
    main(["plans.trends.store_day_net_sales", small, out])
    assert spark.read.parquet(out).count() > 0
