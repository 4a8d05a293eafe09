"""Segments, demand forecast and repeat propensity against brute-force answers."""

from __future__ import annotations

import pandas as pd

from compare import assert_same, duck
from shelfwise.plans import outlook
from shelfwise.plans.sql import reference_sql


def test_demand_forecast_matches_sql(spark, medium):
    assert_same(outlook.product_demand_forecast(spark, medium), duck(medium), reference_sql("product_demand_forecast"))


def test_segments_cover_every_customer_once(spark, odd):
    seg = outlook.customer_segments(spark, odd).toPandas()
    assert seg["customercode"].is_unique and len(seg) > 0
    for col in ("r_score", "f_score", "m_score"):
        assert seg[col].between(1, 5).all()
    champions = seg[seg.segment == "Champions"]
    assert ((champions.r_score >= 4) & (champions.f_score >= 4)).all()
    assert set(seg.segment) <= {"Champions", "Loyal", "New", "At risk", "Hibernating", "Regular"}
    # Fewer days since the last bill never scores lower on recency.
    ordered = seg.sort_values("recency_days")
    assert ordered["r_score"].is_monotonic_decreasing


def test_repeat_propensity_uses_earlier_outcomes_only(spark, odd):
    got = outlook.repeat_propensity(spark, odd).toPandas()
    assert len(got) and not got.duplicated(["alternatestorecode", "customercode"]).any()
    closed = got["first_bill"].map(lambda d: (pd.Timestamp(d) + pd.DateOffset(months=3)))
    for i, row in got.iterrows():
        known = got[(got["band"] == row["band"]) & got["returned"].notna() & (closed < pd.Timestamp(row["first_bill"]))]
        own = known[known["alternatestorecode"] == row["alternatestorecode"]]
        assert row["basis"] == len(own)
        basis = own if len(own) else known
        if len(basis):
            assert abs(row["propensity"] - basis["returned"].astype(float).mean()) < 1e-9
        else:
            assert pd.isna(row["propensity"])
