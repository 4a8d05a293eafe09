"""The combined scorecard agrees, column by column, with the separately checked measure tables."""

from __future__ import annotations

import pytest

from compare import spark_rows
from shelfwise.plans import scorecard

USER_KEY = ["billdate", "alternatestorecode", "storecode", "username"]
POOLED_KEY = ["billdate", "alternatestorecode", "username"]

PARTS = [
    (scorecard.new_customer_sales, USER_KEY, ["newcustbill", "newcustsale", "amount"]),
    (scorecard.offer_sales, USER_KEY, ["quantity", "offersale", "offerqty", "carrbsale", "carrbqty"]),
    (scorecard.category_sales, USER_KEY, [f"{c}{m}" for c in scorecard.CATEGORIES for m in ("sale", "qty")]),
    (scorecard.new_customer_chronic_split, USER_KEY, [
        "newchroniccust", "newchroniccustsale", "newacutecust", "newacutecustsale", "newchronicgenrccust", "newchronicgenrccustsale",
    ]),
    (scorecard.nonminmax_sales, POOLED_KEY, ["nonminmaxsale"]),
    (scorecard.multivitamin_sales, POOLED_KEY, ["mvsale", "mvqty"]),
    (scorecard.bill_value_bands, POOLED_KEY, ["less150bill", "less300bill", "less500bill", "gret500bill"]),
]


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_scorecard_columns_match_measure_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    card = scorecard.sales_scorecard(spark, root)
    assert len(card.columns) == 40
    for job, keys, cols in PARTS:
        part = job(spark, root)
        got = card.select(*keys, *cols).distinct()
        assert spark_rows(got) == spark_rows(part.select(*keys, *cols)), job.__name__


@pytest.mark.parametrize("folder", ["odd"])
def test_user_sales_matches_scorecard_core(spark, request, folder):
    root = request.getfixturevalue(folder)
    users = scorecard.user_sales(spark, root)
    card = scorecard.sales_scorecard(spark, root).select(*users.columns)
    assert spark_rows(users) == spark_rows(card)
