"""Cell layouts of the accounting voucher exports.

Every export is a sequence of rows of 22 text cells. A header row (its marker cell is
non-empty) starts a document; the rows under it are its lines. Cell 0 is the date, cell 1
the party on a header and the item on a line. The layouts differ only in which cells
hold the rest, so the assembly is one pipeline driven by this table.

Cell positions are 0-based. A layout's name is the folder its files are exported to.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    name: str
    family: str  # invoice, service_flat, service_lines, bill, credit_note, vendor_credit
    marker: int | None  # None: every row is a header
    number: int
    rate: int
    date_format: str
    adjustment: tuple[int, ...] = ()
    header_rate: int | None = None  # the header row is also line 1 with this rate cell
    title_row: bool = False  # the file's first row is a column-title row
    reference: int | None = None
    supplier: int | None = None
    treatment: str | None = None  # "lookup" in the tax-treatment list, or a fixed value
    strip_bom: bool = False


# The twelve export layouts: marker, number, rate and adjustment cells, date format and extras.
LAYOUTS: dict[str, Layout] = {
    "invoice_a": Layout("invoice_a", "invoice", marker=3, number=3, rate=8, adjustment=(17,), date_format="d-MMM-yy"),
    "invoice_b": Layout("invoice_b", "invoice", marker=4, number=4, rate=7, adjustment=(16,), date_format="d-MMM-yy"),
    "service_flat": Layout("service_flat", "service_flat", marker=None, number=4, rate=14, adjustment=(17,), date_format="d-MMM-yy"),
    "service_lines": Layout(
        "service_lines", "service_lines", marker=3, number=3, rate=8, header_rate=9, adjustment=(17,), date_format="M/d/yy", strip_bom=True
    ),
    "bill_a": Layout("bill_a", "bill", marker=4, number=5, rate=8, adjustment=(16,), supplier=2, date_format="d-MMM-yy"),
    "bill_b": Layout("bill_b", "bill", marker=4, number=3, rate=8, adjustment=(16, 20), supplier=2, date_format="d-MMM-yy"),
    "bill_c": Layout("bill_c", "bill", marker=4, number=5, rate=8, adjustment=(16, 20), supplier=2, date_format="d-MMM-yy"),
    "credit_note_a": Layout(
        "credit_note_a", "credit_note", marker=2, number=2, rate=12, adjustment=(17,), reference=3, treatment="lookup", title_row=True, date_format="d/M/yy"
    ),
    "credit_note_b": Layout(
        "credit_note_b", "credit_note", marker=2, number=2, rate=12, adjustment=(21,), reference=3, treatment="registered", date_format="d-MMM-yy"
    ),
    "credit_note_c": Layout(
        "credit_note_c", "credit_note", marker=4, number=4, rate=10, adjustment=(17,), reference=5, treatment="lookup", title_row=True, date_format="d-MMM-yy"
    ),
    "vendor_credit_a": Layout("vendor_credit_a", "vendor_credit", marker=2, number=2, rate=7, reference=3, title_row=True, date_format="d-MMM-yy"),
    "vendor_credit_b": Layout("vendor_credit_b", "vendor_credit", marker=2, number=2, rate=12, reference=3, date_format="d-MMM-yy"),
}

# Which master resolves the party, per family.
PARTY_MASTER = {
    "invoice": "contacts",
    "service_flat": "contacts",
    "service_lines": "contacts",
    "credit_note": "contacts",
    "bill": "vendors",
    "vendor_credit": "vendors",
}
ITEM_FAMILIES = ("invoice", "bill", "credit_note", "vendor_credit")
TAX_FAMILIES = ("bill", "vendor_credit")

# The accounting service's document types, as logged by earlier deliveries.
DOC_TYPE = {
    "invoice": "invoices",
    "service_flat": "invoices",
    "service_lines": "invoices",
    "bill": "bills",
    "credit_note": "creditnotes",
    "vendor_credit": "vendorcredits",
}


def layouts_of(*families: str) -> list[Layout]:
    return [lay for lay in LAYOUTS.values() if lay.family in families]
