"""Store codes, bill series, hour buckets, value bands and voucher text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The head office appears as 'HO' among the numeric alternate store codes; reports file it
# under store 1.
HEAD_OFFICE = "HO"
HEAD_OFFICE_STORE = 1
# The warehouse is never a selling store.
WAREHOUSE = "MKWS"
# Codes that are not selling stores in stock reports: warehouse, returns warehouse, supplier.
NON_STORE_CODES = ("MKWS", "RW", "Supplier")

SALE = "SC"
RETURN = "SR"

INTEGER_TEXT = r"^[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def store_number(code: Column | str) -> Column:
    """Alternate store code text to its integer store: 'HO' is 1, digits are themselves."""
    c = _c(code)
    return (
        F.when(c == HEAD_OFFICE, F.lit(HEAD_OFFICE_STORE).cast("bigint"))
        .when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))
    )


def bill_hour(billtime: Column | str) -> Column:
    """Hour of day 0-23 from 12-hour clock text such as ``09:05PM``; ``12:xxAM`` is 0."""
    return F.hour(F.try_to_timestamp(_c(billtime), F.lit("hh:mma")))


def hour_bucket(hour: Column | str) -> Column:
    """17 left-closed buckets: 'Before 8', '8-9 hr' ... '22-23 hr', 'After 23' (hour 23)."""
    h = _c(hour)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when(h < 8, F.lit("Before 8"))
        .when(h >= 23, F.lit("After 23"))
        .otherwise(F.concat(h.cast("string"), F.lit("-"), (h + 1).cast("string"), F.lit(" hr")))
    )


def hour_bucket_labels() -> list[str]:
    """All 17 bucket labels in clock order."""
    return ["Before 8"] + [f"{h}-{h + 1} hr" for h in range(8, 23)] + ["After 23"]


def in_band(value: Column | str, low: float | None, high: float | None, low_closed: bool, high_closed: bool) -> Column:
    """``low <(=) value <(=) high``; an open end is written as None."""
    v = _c(value)
    cond = F.lit(True)
    if low is not None:
        cond = cond & ((v >= low) if low_closed else (v > low))
    if high is not None:
        cond = cond & ((v <= high) if high_closed else (v < high))
    return cond


def document_number(col: Column | str) -> Column:
    """Invoice numbers are posted with '-' where the export has '_'."""
    return F.translate(_c(col), "_", "-")


def strip_bom(col: Column | str) -> Column:
    """Remove a leading U+FEFF byte-order mark."""
    return F.regexp_replace(_c(col), "^﻿", "")


def tax_token(item_name: Column | str) -> Column:
    """The tax rate token of an item name ``<name>_<rate>``: its second '_'-separated part."""
    return F.try_element_at(F.split(_c(item_name), "_"), F.lit(2))
