"""Column functions against Python's own parsing, on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.codes import bill_hour, hour_bucket, store_number, tax_token
from shelfwise.functions.dates import parse_bill_date, parse_two_digit_year

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

date_text = st.one_of(
    st.builds(lambda d, m, y, pad: f"{d:02d}/{m:02d}/{y}" if pad else f"{d}/{m}/{y}",
              st.integers(0, 32), st.integers(0, 13), st.integers(1990, 2030), st.booleans()),
    st.sampled_from(["", "2023-05-17", "30/02/2023", " 1/1/2022", "1/1/20222", "29/02/2024", "31/4/2023"]),
)


def _py_bill_date(text: str):
    parts = text.split("/")
    if len(parts) != 3 or not all(p.isdigit() for p in parts):
        return None
    d, m, y = parts
    if not (1 <= len(d) <= 2 and 1 <= len(m) <= 2 and len(y) == 4):
        return None
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=30))
def test_bill_dates_parse_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_bill_date("t").alias("d")).collect()]
    assert got == [_py_bill_date(t) for t in texts]


@SETTINGS
@given(st.lists(st.builds(lambda d, m, y: dt.date(y, m, d).strftime("%d-%b-%y"),
                          st.integers(1, 28), st.integers(1, 12), st.integers(1950, 2060)), min_size=1, max_size=30))
def test_two_digit_years_pivot_like_strptime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_two_digit_year("t", "d-MMM-yy").alias("d")).collect()]
    assert got == [dt.datetime.strptime(t, "%d-%b-%y").date() for t in texts]


time_text = st.builds(lambda h, m, ap: f"{h:02d}:{m:02d}{ap}", st.integers(1, 12), st.integers(0, 59), st.sampled_from(["AM", "PM"]))


@SETTINGS
@given(st.lists(time_text, min_size=1, max_size=30))
def test_bill_hours_and_buckets(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(bill_hour("t").alias("h"), hour_bucket(bill_hour("t")).alias("c")).collect()
    for t, r in zip(texts, rows):
        hour = dt.datetime.strptime(t, "%I:%M%p").hour
        assert r.h == hour
        want = "Before 8" if hour < 8 else "After 23" if hour == 23 else f"{hour}-{hour + 1} hr"
        assert r.c == want


def test_store_numbers_and_tax_tokens(spark):
    df = spark.createDataFrame([("HO", "Tab_12"), ("7", "Syrup"), ("MKWS", "A_5_x"), ("07", "_"), (None, None)], "c string, i string")
    got = [(r.s, r.t) for r in df.select(store_number("c").alias("s"), tax_token("i").alias("t")).collect()]
    assert got == [(1, "12"), (7, None), (None, "5"), (7, ""), (None, None)]
