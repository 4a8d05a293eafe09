"""The four daily reports of each month, kept from repeated month-to-date dumps.

Every run builds the scorecard, returns, hourly and repeat-customer reports anew from one dump and
stores them as a new version of their month. Only when all four are written does one record
in a ledger make them current, so a stop in between leaves the month as it was, and readers
never see reports of two dumps side by side.
"""

from __future__ import annotations

import datetime as dt
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import Period
from shelfwise.functions.dates import month_start
from shelfwise.plans.customers import VISIT_COLUMNS, repeat_sales_from, visits_from
from shelfwise.plans.dumps import (
    BILL_HEADER_FILES,
    BILL_LINE_FILES,
    checked_headers,
    checked_records,
    dump_records,
    refused_records,
    store_checked,
    typed_clean_lines,
)
from shelfwise.plans.hourly import hourly_sales_from
from shelfwise.plans.sales import clean_headers, clean_lines, load_product_attributes
from shelfwise.plans.scorecard import returns_totals, scorecard_lines, scorecard_table
from shelfwise.session import run_folder
from shelfwise.sources.sinks import previous_day_period
from shelfwise.sources.tables import read_if_exists, read_table

# Months of visits before the reported one that tell who comes again.
HISTORY_MONTHS = 3
LEDGER = "report string, year int, month int, version int, run_day date, delivery int, rows bigint, amount decimal(28,2)"


def month_period(year: int, month: int) -> Period:
    """The whole calendar month."""
    first = dt.date(year, month, 1)
    return Period(first, dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1))


def report_tables(
    lines: DataFrame, headers: DataFrame, visits: DataFrame, attributes: DataFrame, minmax: DataFrame, period: Period
) -> dict[str, DataFrame]:
    """The four reports of a month from its clean bill lines and headers.

    ``visits`` are clean lines (``VISIT_COLUMNS``) of the month and those before it, for repeat
    customers. ``lines`` is read once per report and should be a stored table.
    """
    return {
        "scorecard": scorecard_table(scorecard_lines(lines, period), headers, attributes, minmax),
        "returns": returns_totals(lines),
        "hourly": hourly_sales_from(lines),
        "repeat": repeat_sales_from(visits_from(visits, attributes)).where(F.col("month") == F.lit(period.start)),
    }


class MonthlyReports:
    """Stored reports by year and month, all reports of a month switching to a new version at once.

    Earlier versions stay in the folder until someone clears them; readers never see them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def current(self) -> DataFrame:
        """The ledger's rows (see ``LEDGER``) of each month's current version."""
        ledger = read_if_exists(self.spark, f"{self.root}/_versions")
        if ledger is None:
            return self.spark.createDataFrame([], LEDGER)
        latest = ledger.groupBy("year", "month").agg(F.max("version").alias("version"))
        return ledger.join(latest, ["year", "month", "version"]).select(*[part.split()[0] for part in LEDGER.split(", ")])

    def _path(self, report: str, year: int, month: int, version: int) -> str:
        return f"{self.root}/{report}/year={year}/month={month}/version={version}"

    def read(self, report: str) -> DataFrame:
        """One report over all months, with the columns ``report_year`` and ``report_month``."""
        months = self.current().where(F.col("report") == report).collect()
        parts = [
            self.spark.read.parquet(self._path(report, r["year"], r["month"], r["version"])).withColumns({"report_year": F.lit(r["year"]), "report_month": F.lit(r["month"])})
            for r in months
        ]
        if not parts:
            raise ValueError(f"no month of {report} is stored")
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def replace(self, tables: dict[str, DataFrame], year: int, month: int, run_day: dt.date, delivery: int = 1) -> None:
        """Store ``tables`` as the reports of a month, empty ones too, in place of what is current."""
        tried = read_if_exists(self.spark, f"{self.root}/_started")
        version = 1 if tried is None else tried.agg(F.max("version")).first()[0] + 1
        # A version is claimed first, so a stopped run's files never mix with those of the next one.
        self.spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").parquet(f"{self.root}/_started")
        totals = []
        for report, table in tables.items():
            path = self._path(report, year, month, version)
            table.write.mode("errorifexists").parquet(path)
            rows, amount = self.spark.read.parquet(path).agg(F.count("*"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)")).first()
            totals.append((report, year, month, version, run_day, delivery, rows, amount))
        # One file with all reports, so they become current together.
        self.spark.createDataFrame(totals, LEDGER).coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")


class Dump(NamedTuple):
    """All files of one run day and delivery."""

    run_day: dt.date
    delivery: int


DUMP_NAME = re.compile(rf"(?:{BILL_LINE_FILES}|{BILL_HEADER_FILES})(\d{{8}})_(\d+)_\d+\.csv")


def dumps_in_order(dumps: DataFrame) -> list[Dump]:
    """The dumps that ``dumps`` (file_name, row_pos, line) holds, by run day and delivery number."""
    names = (DUMP_NAME.fullmatch(r["file_name"]) for r in dumps.select("file_name").distinct().collect())
    return sorted({Dump(dt.datetime.strptime(m[1], "%Y%m%d").date(), int(m[2])) for m in names if m})


def records_of(dumps: DataFrame, dump: Dump) -> DataFrame:
    """The CSV records of one dump's files."""
    # Both tests on plain text reach the scan, which then skips other files' rows.
    days = [F.col("file_name").startswith(f"{kind}{dump.run_day:%Y%m%d}_") for kind in (BILL_LINE_FILES, BILL_HEADER_FILES)]
    delivery = F.regexp_extract("file_name", r"_\d{8}_(\d+)_\d+\.csv$", 1).try_cast("int")
    return dumps.where(days[0] | days[1]).where(delivery == dump.delivery)


def run_dump(store: MonthlyReports, dumps: DataFrame, dump: Dump, earlier: DataFrame, attributes: DataFrame, minmax: DataFrame, work: str) -> None:
    """Build the four reports of one dump and make them its month's current ones.

    The dump is cleaned once, into a table under ``work``; refused records go to a quarantine beside it.
    """
    year, month = previous_day_period(dump.run_day)
    period = month_period(year, month)
    records = records_of(dumps, dump)
    folder = f"{work}/{dump.run_day:%Y%m%d}_{dump.delivery}"
    checked = store_checked(checked_records(dump_records(records)), f"{folder}/checked/lines")
    heads = store_checked(checked_headers(dump_records(records, files=BILL_HEADER_FILES, table="sales_abstract")), f"{folder}/checked/headers")
    typed_clean_lines(checked).write.mode("errorifexists").parquet(f"{folder}/lines")
    clean_headers(heads.where("reason is null")).write.mode("errorifexists").parquet(f"{folder}/headers")
    refused_records(checked).union(refused_records(heads)).write.mode("errorifexists").parquet(f"{folder}/quarantine")

    lines, headers = (store.spark.read.parquet(f"{folder}/{name}") for name in ("lines", "headers"))
    since = F.add_months(F.lit(period.start), -HISTORY_MONTHS)
    own = lines.select(VISIT_COLUMNS).where(month_start("billdate") == F.lit(period.start))
    visits = own.unionByName(earlier.where((F.col("billdate") >= since) & (F.col("billdate") < F.lit(period.start))))
    store.replace(report_tables(lines, headers, visits, attributes, minmax, period), year, month, dump.run_day, dump.delivery)


def daily_reports_rerun(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every dump in order and return what each month's current reports hold.

    Given the folder ``out`` of an earlier call, a stopped series is continued: dumps up to the last
    one whose reports became current are not run again. Returns one row per report and month:
    (report, year, month, run_day, delivery, rows, amount).
    """
    out = out or run_folder(spark, "monthly_reports")
    store, work = MonthlyReports(spark, f"{out}/reports"), run_folder(spark, "dump_work")
    dumps = read_table(spark, root, "dump_lines")
    done = store.current().agg(F.max(F.struct("run_day", "delivery"))).first()[0]
    todo = [dump for dump in dumps_in_order(dumps) if done is None or dump > tuple(done)]
    if todo:
        # Earlier months are read once for all dumps.
        clean_lines(read_table(spark, root, "sales_detail"), VISIT_COLUMNS).select(VISIT_COLUMNS).write.parquet(f"{work}/earlier")
        attributes, minmax = load_product_attributes(spark, root), read_table(spark, root, "allminmax")
        for dump in todo:
            run_dump(store, dumps, dump, spark.read.parquet(f"{work}/earlier"), attributes, minmax, work)
    return store.current().select("report", "year", "month", "run_day", "delivery", "rows", "amount")
