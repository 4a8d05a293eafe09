"""Streaming landing on small arriving files: copies across batches, late lines, rejects."""

from __future__ import annotations

import random
import tempfile

import pytest
from compare import spark_rows
from tables import LINE_DEFAULTS, rows_for
from shelfwise.plans.customers import repeat_sales_from, visits_from
from shelfwise.plans.hourly import hourly_cells
from shelfwise.plans.sales import clean_lines
from shelfwise.plans.trends import store_day_from
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming.dumps import StreamedLines, dump_stream
from shelfwise.streaming.repeats import StreamedRepeats


def _frame(spark, records):
    return spark.createDataFrame(rows_for("sales_detail", records, LINE_DEFAULTS), SCHEMAS["sales_detail"])


def test_stream_drops_late_copies_and_keeps_late_lines(spark):
    root = tempfile.mkdtemp(prefix="shelfwise-stream-")
    may = [
        {"source_file": "WS_May_2023_Detail.csv", "row_pos": 1, "billnumber": "M1", "amount": "10"},
        {"source_file": "WS_May_2023_Detail.csv", "row_pos": 2, "billnumber": "M1", "amount": "5", "billtime": "07:00PM"},
        {"source_file": "WS_May_2023_Detail.csv", "row_pos": 3, "billseries": "ST", "billnumber": "M2"},
    ]
    june = [
        {"source_file": "WS_Jun_2023_Detail.csv", "row_pos": 10, "billdate": "2/6/2023", "billnumber": "J1", "amount": "7"},
        # A line of the May bill M1 arriving in the June dump.
        {"source_file": "WS_Jun_2023_Detail.csv", "row_pos": 11, "billdate": "10/5/2023", "billnumber": "M1", "amount": "3"},
        # May's first row delivered again.
        {"source_file": "WS_May_2023_Detail.csv", "row_pos": 1, "billnumber": "M1", "amount": "10"},
    ]
    incoming = f"{root}/incoming"
    _frame(spark, may).coalesce(1).write.parquet(f"{incoming}/WS_May_2023_Detail.csv")
    store = StreamedLines(spark, f"{root}/landed")
    store.run(dump_stream(spark, f"{incoming}/*"))
    _frame(spark, june).coalesce(1).write.parquet(f"{incoming}/WS_Jun_2023_Detail.csv")
    store.run(dump_stream(spark, f"{incoming}/*"))

    everything = _frame(spark, may + june)
    batch_clean = clean_lines(everything)
    assert store.lines().count() == 4
    assert spark_rows(store.lines()) == spark_rows(batch_clean.select(*store.lines().columns))
    day = {(r.billdate.isoformat(), r.bills): float(r.sales) for r in store.store_day().collect()}
    assert day == {("2023-05-10", 1): 18.0, ("2023-06-02", 1): 7.0}
    assert spark_rows(store.store_day()) == spark_rows(store_day_from(batch_clean))
    assert spark_rows(store.hourly()) == spark_rows(hourly_cells(batch_clean))
    quarantine = spark.read.parquet(f"{root}/landed/quarantine").collect()
    assert [(r.row_pos, r.reason) for r in quarantine] == [(3, "other_series")]


def test_a_small_batch_is_stored_in_few_files(spark):
    root = tempfile.mkdtemp(prefix="shelfwise-stream-")
    lines = [{"source_file": f"f{i % 4}.csv", "row_pos": i, "billseries": "ST" if i % 5 == 0 else "SC"} for i in range(400)]
    _frame(spark, lines).coalesce(1).write.parquet(f"{root}/incoming/dumps")
    StreamedLines(spark, f"{root}/landed").run(dump_stream(spark, f"{root}/incoming/*"))
    keys = spark.read.parquet(f"{root}/landed/keys")
    assert keys.select("source_file", "row_pos").distinct().count() == keys.count() == 400
    # One file of accepted and one of refused rows for each of the four dumps, however many tasks a shuffle has.
    assert len(keys.inputFiles()) <= 8


def test_clock_text_is_parsed_once_per_test_and_bucket(spark):
    root = tempfile.mkdtemp(prefix="shelfwise-stream-")
    _frame(spark, [{"row_pos": 1, "billtime": "09:05PM"}, {"row_pos": 2, "billtime": "late"}]).write.parquet(f"{root}/incoming/dumps")
    plans = {}

    class Watched(StreamedLines):
        def _replaced(self, df, name, batch_id):
            plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
            return super()._replaced(df, name, batch_id)

    store = Watched(spark, f"{root}/landed")
    store.run(dump_stream(spark, f"{root}/incoming/*", files_per_batch=9))
    assert [(r.cat, r.billnumber) for r in store.hourly().collect()] == [("21-22 hr", 1)]
    assert 1 <= plans["hourly_bills"].count("hh:mma") <= 2


def test_repeat_customers_follow_late_lines_and_stops(spark, monkeypatch):
    """Invented lines of eight months in five files, so that most months grow after they were reported."""
    rng = random.Random(6)
    records = [
        {
            "source_file": f"f{rng.randint(0, 4)}.csv", "row_pos": i, "billdate": f"{rng.randint(1, 9)}/{rng.choice([1, 2, 3, 4, 5, 6, 8, 9])}/2023",
            "customercode": rng.randint(1, 9), "productcode": rng.randint(1, 2), "amount": str(rng.randint(1, 50)), "billnumber": f"B{i}",
        }
        for i in range(160)
    ]
    labels = spark.createDataFrame([(1, "Generic Medicine"), (2, "Other")], "productcode long, mislabel string")
    root = tempfile.mkdtemp(prefix="shelfwise-stream-")
    store = StreamedRepeats(spark, f"{root}/landed", labels)
    refresh = store.refresh
    for k in range(5):
        own = [r for r in records if r["source_file"] == f"f{k}.csv"]
        _frame(spark, own + own[:3]).coalesce(1).write.parquet(f"{root}/incoming/{k}")
        if k == 2:  # stops before the report is written
            monkeypatch.setattr(store, "refresh", lambda touched: 1 / 0)
            with pytest.raises(Exception):
                store.run(dump_stream(spark, f"{root}/incoming/*"))
            monkeypatch.setattr(store, "refresh", refresh)
        store.run(dump_stream(spark, f"{root}/incoming/*"))
        so_far = _frame(spark, [r for r in records if r["source_file"] <= f"f{k}.csv"])
        expected = repeat_sales_from(visits_from(clean_lines(so_far), labels))
        assert spark_rows(store.repeats()) == spark_rows(expected)
    assert store.repeats().where("repeatbills > 0").count() > 20
