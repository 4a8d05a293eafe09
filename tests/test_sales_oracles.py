"""Cleaning and scorecard jobs against independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from shelfwise.plans import sales, scorecard
from shelfwise.plans.sql import reference_sql

JOBS = {
    "sales_detail_rejects": sales.sales_detail_rejects,
    "clean_sales_abstract": sales.clean_sales_abstract,
    "product_attributes": sales.product_attributes,
    "store_code_map": sales.store_code_map,
    "late_lines_by_month": sales.late_lines_by_month,
    "month_window_lines": sales.month_window_lines,
    "offer_otc_extract": scorecard.offer_otc_extract,
    "new_customer_sales": scorecard.new_customer_sales,
    "offer_sales": scorecard.offer_sales,
    "category_sales": scorecard.category_sales,
    "new_customer_chronic_split": scorecard.new_customer_chronic_split,
    "nonminmax_sales": scorecard.nonminmax_sales,
    "multivitamin_sales": scorecard.multivitamin_sales,
    "bill_value_bands": scorecard.bill_value_bands,
    "bill_product_totals": scorecard.bill_product_totals,
    "returns_summary": scorecard.returns_summary,
}


@pytest.mark.parametrize("folder", ["odd", "medium"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, root), duck(root), reference_sql(name))


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_clean_table_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    stored = sales.clean_sales_detail(spark, root)
    assert_same(stored, duck(root), reference_sql("clean_sales_detail"))
