"""Date parsing for point-of-sale dumps and voucher exports.

Point-of-sale dumps write bill dates as day/month/four-digit year with or without zero
padding (``5/6/2023`` and ``05/06/2023``). Voucher exports use two-digit years
(``07-Oct-22``, ``6/5/23``); those follow the usual C-library pivot: ``00``-``68`` are
20xx and ``69``-``99`` are 19xx. Every parser returns null for text that is not a real
calendar date, so a bad value never aborts a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bill dates: one or two digits for day and month, exactly four for the year.
DMY4_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# English month abbreviations as they appear in monthly dump file names.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Dump file names carry the month they were cut for: WS_<Mon>_<yyyy>_Detail.csv.
DUMP_FILE_MONTH = r"WS_([A-Za-z]{3})_([0-9]{4})_"


def parse_bill_date(col: Column | str) -> Column:
    """``d/M/yyyy`` text to a date; null unless the text has that shape and is a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DMY4_SHAPE), F.try_to_date(c, "d/M/yyyy"))


def parse_two_digit_year(col: Column | str, fmt: str) -> Column:
    """Parse a date with a two-digit year (``yy`` in ``fmt``), pivoting 69-99 to the 1900s."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_date(c, fmt)
    return F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed)


def month_start(col: Column | str) -> Column:
    """First day of the month of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month").cast("date")


def dump_file_month(source_file: Column | str) -> Column:
    """First day of the month named by a monthly dump file, or null for other names."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    mon = F.regexp_extract(c, DUMP_FILE_MONTH, 1)
    year = F.regexp_extract(c, DUMP_FILE_MONTH, 2)
    return F.when(mon != "", F.try_to_date(F.concat(F.lit("1-"), mon, F.lit("-"), year), "d-MMM-yyyy"))


def iso_date_text(col: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text, the form the accounting service expects."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")
