"""Customer, hourly, movement and stock jobs against independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from shelfwise.plans import customers, hourly, movement, stock
from shelfwise.plans.sql import reference_sql

JOBS = {
    "customer_day_totals": customers.customer_day_totals,
    "months_with_history": customers.months_with_history,
    "repeat_customer_sales": customers.repeat_customer_sales,
    "customer_rfm": customers.customer_rfm,
    "customer_cohort_retention": customers.customer_cohort_retention,
    "customer_dimension_merge": customers.customer_dimension_merge,
    "hourly_sales": hourly.hourly_sales,
    "weekday_hour_sales": hourly.weekday_hour_sales,
    "product_movement": movement.product_movement,
    "stock_valuation": stock.stock_valuation,
    "excess_stock": stock.excess_stock,
    "reorder_candidates": stock.reorder_candidates,
    "stock_expiry_risk": stock.stock_expiry_risk,
    "stock_cover_days": stock.stock_cover_days,
    "non_moving_stock_value": stock.non_moving_stock_value,
    "current_stock_merge": stock.current_stock_merge,
}


@pytest.mark.parametrize("folder", ["odd", "medium"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, root), duck(root), reference_sql(name))
