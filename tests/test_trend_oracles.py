"""Trend queries against DuckDB SQL; sampled and approximate queries against exact answers."""

from __future__ import annotations

import pandas as pd
import pytest

from compare import assert_same, duck
from shelfwise.plans import trends
from shelfwise.plans.sql import reference_sql

JOBS = {
    "store_day_net_sales": trends.store_day_net_sales,
    "store_month_growth": trends.store_month_growth,
    "salesperson_month_rank": trends.salesperson_month_rank,
    "top_products_store_month": trends.top_products_store_month,
    "generic_share_by_salesperson": trends.generic_share_by_salesperson,
    "returns_rate_by_product": trends.returns_rate_by_product,
    "rolling_7day_store_sales": trends.rolling_7day_store_sales,
    "basket_size_by_store_month": trends.basket_size_by_store_month,
    "bill_header_reconciliation": trends.bill_header_reconciliation,
}


@pytest.mark.parametrize("folder", ["odd", "medium"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, root), duck(root), reference_sql(name))


BILLS_SQL = """
SELECT alternatestorecode, date_trunc('month', billdate)::DATE AS month, storecode, billdate, billnumber,
       CAST(SUM(amount) AS DOUBLE) AS amount
FROM clean_sales_detail WHERE billseries = 'SC' GROUP BY ALL
"""


def _dated(frame, cols=("month", "billdate")):
    for c in cols:
        if c in frame.columns:
            frame[c] = pd.to_datetime(frame[c])
    return frame


def _exact_bills(root):
    con = duck(root)
    clean = reference_sql("clean_sales_detail")
    return _dated(con.sql(f"WITH clean_sales_detail AS ({clean}) {BILLS_SQL}").df())


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_audit_sample_sizes_and_values(spark, request, folder):
    root = request.getfixturevalue(folder)
    bills = _exact_bills(root)
    sample = _dated(trends.sample_bills_for_audit(spark, root, seed=3).toPandas())
    sizes = bills.groupby(["alternatestorecode", "month"]).size()
    got = sample.groupby(["alternatestorecode", "month"]).size()
    expected = sizes.apply(lambda n: max(1, int(n / 100 + 0.5)))
    assert got.sort_index().tolist() == expected.sort_index().tolist()
    assert list(got.sort_index().index) == list(expected.sort_index().index)
    assert not sample.duplicated(["storecode", "billdate", "billnumber"]).any()
    merged = sample.merge(bills, on=["storecode", "billdate", "billnumber"], suffixes=("", "_exact"))
    assert len(merged) == len(sample)
    assert (merged["amount"].astype(float) - merged["amount_exact"]).abs().max() < 1e-6
    again = trends.sample_bills_for_audit(spark, root, seed=3).toPandas()
    assert sorted(map(tuple, again[["storecode", "billnumber"]].values)) == sorted(map(tuple, sample[["storecode", "billnumber"]].values))


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_approx_distinct_customers_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    exact = con.sql(
        f"WITH clean_sales_detail AS ({reference_sql('clean_sales_detail')}) "
        "SELECT alternatestorecode, date_trunc('month', billdate)::DATE AS month, COUNT(DISTINCT customercode) AS n "
        "FROM clean_sales_detail WHERE billseries = 'SC' AND customercode IS NOT NULL GROUP BY ALL"
    ).df()
    exact = _dated(exact)
    got = _dated(trends.approx_distinct_customers(spark, root).toPandas())
    merged = exact.merge(got, on=["alternatestorecode", "month"], how="outer")
    assert len(merged) == len(exact) == len(got)
    assert ((merged["customers"] - merged["n"]).abs() <= 0.05 * merged["n"]).all()


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_approx_quantiles_are_near_rank_bill_values(spark, request, folder):
    root = request.getfixturevalue(folder)
    bills = _exact_bills(root)
    got = _dated(trends.approx_bill_value_quantiles(spark, root).toPandas())
    for row in got.itertuples():
        values = sorted(bills[(bills.alternatestorecode == row.alternatestorecode) & (bills.month == row.month)]["amount"])
        n = len(values)
        assert row.bills == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert any(abs(x - v) < 1e-6 for x in values)
            ranks = [i for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_approx_top_products_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    exact = con.sql(
        f"WITH clean_sales_detail AS ({reference_sql('clean_sales_detail')}) "
        "SELECT productcode, COUNT(*) AS n FROM clean_sales_detail WHERE billseries = 'SC' GROUP BY 1"
    ).df()
    total, k = exact["n"].sum(), 20
    got = trends.approx_top_products(spark, root, k).toPandas().merge(exact, on="productcode")
    assert len(got) <= k
    heavy = set(exact[exact.n > total / k].productcode)
    assert heavy <= set(got.productcode)
    assert (got.n >= total / (2 * k)).all()
    assert ((got["lines"] - got["n"]).abs() <= 0.001 * total).all()
