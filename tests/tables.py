"""Build small input tables for hand-worked cases."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

from shelfwise.sources.tables import SCHEMAS, table_path

LINE_DEFAULTS = {
    "source_file": "WS_May_2023_Detail.csv",
    "alternatestorecode": "2",
    "storecode": 102,
    "storename": "Test Store",
    "billdate": "10/5/2023",
    "billtime": "10:15AM",
    "billseries": "SC",
    "billnumber": "B1",
    "customercode": 5001,
    "customername": "Test Customer",
    "salesmanname": "ANU",
    "productcode": 100,
    "productname": "Test Tablet",
    "batch": "T1",
    "department": "PHARMA",
    "promotionname": None,
    "quantity": 1,
    "amount": "10.00",
    "tax": "1.00",
    "costofsale": "7.00",
    "basevalue": "9.00",
}

MONEY_FIELDS = {"amount", "tax", "costofsale", "basevalue", "itemcost", "debit", "credit"}


def _value(name, v):
    if v is not None and name in MONEY_FIELDS:
        return decimal.Decimal(str(v))
    return v


def rows_for(name: str, records: list[dict], defaults: dict | None = None) -> list[tuple]:
    fields = [f.name for f in SCHEMAS[name].fields]
    out = []
    for i, rec in enumerate(records):
        full = {**(defaults or {}), "row_pos": i, **rec}
        out.append(tuple(_value(f, full.get(f)) for f in fields))
    return out


def write_tables(spark, **tables: list[dict]) -> str:
    """Write every declared table (empty unless given) into a new folder; return the folder."""
    folder = tempfile.mkdtemp(prefix="shelfwise-case-")
    for name, schema in SCHEMAS.items():
        records = tables.get(name, [])
        defaults = LINE_DEFAULTS if name == "sales_detail" else None
        spark.createDataFrame(rows_for(name, records, defaults), schema).write.parquet(table_path(folder, name))
    return folder


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
