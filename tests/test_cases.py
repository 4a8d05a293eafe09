"""Hand-worked cases: small inputs whose expected results are worked out by hand."""

from __future__ import annotations

import json

from tables import day, write_tables
from shelfwise.plans import customers, hourly, ledger, movement, sales, scorecard, vouchers
from shelfwise.plans.sales import clean_lines
from shelfwise.sources.tables import read_table


def test_store_codes(spark):
    root = write_tables(spark, sales_detail=[
        {"alternatestorecode": "HO", "storecode": 1},
        {"alternatestorecode": "7", "storecode": 107},
        {"alternatestorecode": "MKWS", "storecode": 900},
        {"alternatestorecode": None, "storecode": 108},
    ])
    got = sorted(r.alternatestorecode for r in clean_lines(read_table(spark, root, "sales_detail")).collect())
    assert got == [1, 7]
    reasons = {r.row_pos: r.reason for r in sales.sales_detail_rejects(spark, root).collect()}
    assert reasons == {2: "excluded_store", 3: "missing_store"}


def test_value_bands_leave_150_and_500_out(spark):
    values = ["149.99", "150", "150.01", "300", "300.01", "500", "500.01"]
    root = write_tables(spark, sales_detail=[{"billnumber": f"B{i}", "amount": v} for i, v in enumerate(values)])
    row = scorecard.bill_value_bands(spark, root).first()
    assert (row.less150bill, row.less300bill, row.less500bill, row.gret500bill) == (1, 2, 1, 1)


def test_pack_size_and_discount(spark):
    root = write_tables(spark, sales_detail=[
        {"productcode": 9944, "promotionname": "SCHEME A", "quantity": 7, "amount": "70"},
        {"productcode": 18542, "promotionname": "Disc 2 Perc", "quantity": 3, "amount": "30", "billnumber": "B2"},
    ])
    lines = {r.productcode: r for r in scorecard.offer_otc_extract(spark, root).collect()}
    assert float(lines[9944].offerqty) == 1.4 and float(lines[9944].offersale) == 70
    assert float(lines[18542].offerqty) == 3 and lines[18542].offersale is None
    totals = scorecard.offer_sales(spark, root).first()
    assert float(totals.qty) == 4.4 and float(totals.offersale) == 70 and float(totals.offerqty) == 4.4


def test_carry_bag_amount_counts_quantity_zeroed(spark):
    root = write_tables(spark, sales_detail=[{"productcode": 3905, "quantity": 4, "amount": "6"}, {"quantity": 2, "billnumber": "B2"}])
    row = scorecard.offer_sales(spark, root).first()
    assert (row.quantity, float(row.carrbsale), row.carrbqty) == (2, 6.0, 4)


def test_overlapping_categories(spark):
    root = write_tables(
        spark,
        sales_detail=[{"productcode": 100, "amount": "10"}],
        mismapping=[{"productcode": 100, "mislabel": "Generic OTC"}],
    )
    row = scorecard.category_sales(spark, root).first()
    assert (float(row.gensale), float(row.genotcsale), float(row.otcsale), float(row.brandedotcsale)) == (10, 10, 10, 0)


def test_chronic_cohort_takes_acute_lines_of_chronic_customers(spark):
    lines = [
        {"billnumber": "A1", "customercode": 1, "productcode": 10, "amount": "100"},
        {"billnumber": "A2", "customercode": 1, "productcode": 20, "amount": "40", "billdate": "11/5/2023"},
        {"billnumber": "B1", "customercode": 2, "productcode": 20, "amount": "30"},
    ]
    headers = [
        {"source_file": "WS_May_2023_Abstract.csv", "alternatestorecode": "2", "storecode": 102, "storename": "S", "billdate": d,
         "billseries": "SC", "billnumber": b, "customercode": c, "new_customer_type": "NEW", "amount": "1"}
        for b, c, d in (("A1", 1, "10/5/2023"), ("A2", 1, "11/5/2023"), ("B1", 2, "10/5/2023"))
    ]
    root = write_tables(spark, sales_detail=lines, sales_abstract=headers,
                        chroniclist=[{"productcode": 10, "acutechronic": "Chronic"}, {"productcode": 20, "acutechronic": "Acute"}])
    rows = scorecard.new_customer_chronic_split(spark, root).collect()
    assert sum(r.newchroniccust for r in rows) == 2  # customer 1 on two days
    assert sum(float(r.newchroniccustsale) for r in rows) == 140
    assert sum(r.newacutecust for r in rows) == 1 and sum(float(r.newacutecustsale) for r in rows) == 30


def _visit(date, store, customer, amount, bill="B1"):
    return {"billdate": date, "alternatestorecode": str(store), "storecode": 100 + store, "customercode": customer,
            "amount": amount, "billnumber": bill}


def test_repeat_customers_need_the_same_store(spark):
    history = [_visit("5/1/2023", 2, 1, "5"), _visit("5/2/2023", 3, 2, "5"), _visit("5/3/2023", 3, 9, "5")]
    april = [_visit("10/4/2023", 2, 1, "10", "R1"), _visit("10/4/2023", 2, 2, "20", "R2"), _visit("10/4/2023", 2, 3, "30", "R3")]
    root = write_tables(spark, sales_detail=history + april)
    rows = [r for r in customers.repeat_customer_sales(spark, root).collect() if r.month == day("2023-04-01")]
    assert len(rows) == 1
    assert (float(rows[0].amount), float(rows[0].repeatsale), rows[0].repeatbills) == (60, 10, 1)


def test_repeat_bills_count_visits(spark):
    history = [_visit("5/1/2023", 2, 1, "5"), _visit("5/2/2023", 2, 1, "5"), _visit("5/3/2023", 2, 1, "5")]
    april = [_visit("10/4/2023", 2, 1, "10", "R1"), _visit("10/4/2023", 2, 1, "10", "R2")]
    root = write_tables(spark, sales_detail=history + april)
    row = [r for r in customers.repeat_customer_sales(spark, root).collect() if r.month == day("2023-04-01")][0]
    assert row.repeatbills == 1 and float(row.repeatsale) == 20


def test_short_history_reports_nothing(spark):
    root = write_tables(spark, sales_detail=[_visit("5/1/2023", 2, 1, "5"), _visit("5/3/2023", 2, 1, "5"), _visit("5/4/2023", 2, 1, "5")])
    assert customers.repeat_customer_sales(spark, root).count() == 0


def test_hour_buckets_and_dense_grid(spark):
    times = ["12:05AM", "07:59AM", "08:00AM", "12:00PM", "11:00PM"]
    root = write_tables(spark, sales_detail=[{"billtime": t, "billnumber": f"B{i}"} for i, t in enumerate(times)])
    cells = {r.cat: r.billnumber for r in hourly.hourly_sales(spark, root).collect() if r.billnumber}
    assert cells == {"Before 8": 2, "8-9 hr": 1, "12-13 hr": 1, "After 23": 1}
    root = write_tables(spark, sales_detail=[
        {"alternatestorecode": "2", "billdate": "1/5/2023"},
        {"alternatestorecode": "3", "storecode": 103, "billdate": "2/5/2023", "billtime": None},
    ])
    grid = hourly.hourly_sales(spark, root).collect()
    assert len(grid) == 68 and sum(1 for r in grid if r.billnumber == 0) == 67


def test_movement_average_over_months_with_sales(spark):
    months = [("5/9/2023", 4), ("5/11/2023", 3), ("5/12/2023", 3)]
    root = write_tables(spark, sales_detail=[{"billdate": d, "quantity": q, "billnumber": d} for d, q in months])
    row = movement.product_movement(spark, root).first()
    assert (row.qty_m1, row.qty_m2, row.qty_m3, row.qty_m4) == (4, None, 3, 3)
    assert (row.l4m_freq, row.avg_qty, row.nm_category) == (3, 3.33, "Moving")


def test_ledger_wide_pads_to_longest_voucher(spark):
    rows = [
        {"source_file": "Sales-1.xls", "particulars": "Opening Balance"},
        {"source_file": "Sales-1.xls", "vch_no": "V1", "particulars": "Acme", "debit": "10"},
        {"source_file": "Sales-1.xls", "particulars": "Sales", "credit": "10"},
        {"source_file": "Sales-1.xls", "vch_no": "V2", "particulars": "Zed", "debit": "5"},
    ]
    root = write_tables(spark, ledger_rows=rows)
    wide = {r.vch_no: r for r in ledger.ledger_wide(spark, root).collect()}
    assert (float(wide["V1"].debit_0), wide["V1"].debit_1, wide["V1"].credit_0, float(wide["V1"].credit_1)) == (10, None, None, 10)
    assert (float(wide["V2"].debit_0), wide["V2"].debit_1) == (5, None)


def _cells(**at) -> list[str]:
    cells = [""] * 22
    for k, v in at.items():
        cells[int(k[1:])] = v
    return cells


MASTERS = [
    {"master_kind": "contacts", "id": "C1", "name": "Acme Chemists"},
    {"master_kind": "vendors", "id": "V1", "name": "Bolt Pharma"},
    {"master_kind": "items", "id": "I1", "name": "Tab_12"},
    {"master_kind": "items", "id": "I2", "name": "Syrup_5"},
    {"master_kind": "taxes", "id": "T12", "name": "12"},
    {"master_kind": "taxes", "id": "T5", "name": "5"},
]


def test_last_listed_master_row_wins(spark):
    root = write_tables(spark, name_master=[
        {"master_kind": "contacts", "id": "1", "name": "Acme"},
        {"master_kind": "contacts", "id": "2", "name": "Acme"},
        {"master_kind": "contacts", "id": "3", "name": "Acme "},
    ])
    got = {(r.name, r.id, r.rows) for r in vouchers.resolve_master_ids(spark, root).collect()}
    assert got == {("Acme", "2", 2), ("Acme ", "3", 1)}
