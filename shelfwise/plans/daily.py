"""The daily run, the file-by-file clean-line load and the incremental report refresh.

* ``run_daily_reports`` builds the scorecard, returns, repeat-customer and hourly tables
  from one day's month-to-date dumps (plus three earlier months of history for repeats)
  and files them under the previous day's year and month; a rerun replaces only that
  month's reports, all at once.
* ``CleanLineStore`` loads dump files one at a time into a clean table partitioned by
  source file, with a quarantine beside it and a ledger of loaded files. A stop at any
  point is safe: a file's partition is replaced before the ledger records it, so a file
  offered again is reloaded in place, never duplicated.
* ``refresh_reports`` recomputes only the report months that new lines or bill headers touch
  (for repeat customers also the three months after, whose lookback they change).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import Period
from shelfwise.functions.dates import dump_file_month, month_start
from shelfwise.plans.customers import VISIT_COLUMNS, repeat_sales_from, visits_from
from shelfwise.plans.hourly import hourly_sales_from
from shelfwise.plans.monthly import MonthlyReports, report_tables
from shelfwise.plans.sales import CLEAN_LINE_COLUMNS, clean_headers, clean_lines, dump_file_names, load_product_attributes, rejected_lines
from shelfwise.plans.scorecard import returns_totals, scorecard_lines, scorecard_table
from shelfwise.session import run_folder
from shelfwise.sources.sinks import previous_day_period, replace_partition
from shelfwise.sources.tables import read_if_exists, read_table


def _month_bounds(month: dt.date) -> tuple[dt.date, dt.date]:
    first = dt.date(month.year, month.month, 1)
    nxt = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def run_daily_reports(spark: SparkSession, root: str, run_date: dt.date, out: str) -> DataFrame:
    """Make the day's four reports the current ones of their month under ``out``; return (report, year, month, rows)."""
    year, month = previous_day_period(run_date)
    month_first = dt.date(year, month, 1)
    (current_file, _), *before = dump_file_names(month_first, months_back=3)
    detail = read_table(spark, root, "sales_detail")
    # The month is cleaned once, with all columns; of earlier months only visits are read.
    today = f"{run_folder(spark, 'month_to_date')}/lines"
    clean_lines(detail.where(F.col("source_file") == current_file)).write.parquet(today)
    earlier = clean_lines(detail.where(F.col("source_file").isin([name for name, _ in before])), VISIT_COLUMNS).select(VISIT_COLUMNS)
    headers = clean_headers(read_table(spark, root, "sales_abstract").where(F.col("source_file") == current_file.replace("_Detail.csv", "_Abstract.csv")))
    attributes, minmax = load_product_attributes(spark, root), read_table(spark, root, "allminmax")
    store = MonthlyReports(spark, out)
    period = Period(month_first, run_date - dt.timedelta(days=1))
    lines = spark.read.parquet(today)
    visits = lines.select(VISIT_COLUMNS).unionByName(earlier)
    store.replace(report_tables(lines, headers, visits, attributes, minmax, period), year, month, run_date)
    return store.current().where((F.col("year") == year) & (F.col("month") == month)).select("report", "year", "month", "rows")


def latest_run_date(spark: SparkSession, root: str) -> dt.date:
    """The day after the latest parseable bill date in the dumps."""
    last = clean_lines(read_table(spark, root, "sales_detail")).agg(F.max("billdate")).first()[0]
    return last + dt.timedelta(days=1)


# -- file-by-file clean-line load -------------------------------------------------------


class CleanLineStore:
    """Clean lines stored per source file, with a quarantine and a ledger of loaded files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines_path = f"{self.root}/clean_lines"
        self.quarantine_path = f"{self.root}/quarantine"
        self.ledger_path = f"{self.root}/_loaded_files"

    def loaded(self) -> set[str]:
        ledger = read_if_exists(self.spark, self.ledger_path)
        return set() if ledger is None else {r["source_file"] for r in ledger.select("source_file").distinct().collect()}

    def load_file(self, raw: DataFrame, source_file: str) -> None:
        """Replace ``source_file``'s partition of the clean table and quarantine, then record it."""
        rows = raw.where(F.col("source_file") == source_file)
        for frame, path in ((clean_lines(rows), self.lines_path), (rejected_lines(rows), self.quarantine_path)):
            replace_partition(frame.drop("source_file"), path, source_file=source_file)
        entry = self.spark.createDataFrame([(source_file, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], "source_file string, loaded_at timestamp_ntz")
        entry.write.mode("append").parquet(self.ledger_path)

    def load(self, raw: DataFrame, files: list[str], reload: bool = False) -> list[str]:
        """Load the files not yet recorded (all of them when ``reload``), in the given order."""
        done = set() if reload else self.loaded()
        loaded = []
        for name in files:
            if name in done:
                continue
            self.load_file(raw, name)
            loaded.append(name)
        return loaded

    def lines(self) -> DataFrame:
        return self.spark.read.parquet(self.lines_path).select(*CLEAN_LINE_COLUMNS)

    def totals(self) -> DataFrame:
        return self.lines().groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(18,2)").alias("amount")
        )


def dump_files_in_order(raw: DataFrame) -> list[str]:
    """Source files of the dumps, oldest month first (files without a month name last)."""
    rows = raw.select("source_file").distinct().withColumn("m", dump_file_month("source_file")).orderBy(
        F.col("m").asc_nulls_last(), "source_file"
    ).collect()
    return [r["source_file"] for r in rows]


# -- incremental report refresh --------------------------------------------------------


def months_touched(lines: DataFrame) -> list[dt.date]:
    return sorted(r["m"] for r in lines.select(month_start("billdate").alias("m")).distinct().collect())


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def refresh_reports(
    spark: SparkSession, store: CleanLineStore, headers: DataFrame, root: str, months: list[dt.date], out: str, lookback: int = 3
) -> None:
    """Recompute the monthly reports of ``months`` (and the repeat months they affect) in place.

    ``headers`` are the clean bill headers known so far. Only lines of these months are read,
    and for repeat customers those of the months around them.
    """
    attributes = load_product_attributes(spark, root)
    minmax = read_table(spark, root, "allminmax")
    repeat_months = sorted({_add_months(m, k) for m in months for k in range(lookback + 1)})

    def write(df: DataFrame, name: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("report_month")
            .parquet(f"{out}/{name}")
        )

    if not months:
        return
    first, _ = _month_bounds(months[0])
    _, last = _month_bounds(months[-1])
    in_range = store.lines().where(F.col("billdate").between(F.lit(first), F.lit(last)))
    wanted = in_range.where(month_start("billdate").isin(list(months))).withColumn("report_month", month_start("billdate"))
    card = scorecard_table(scorecard_lines(wanted, Period(first, last)), headers, attributes, minmax, cohort_scope=("report_month",))
    write(card.withColumn("report_month", month_start("billdate")), "scorecard")
    write(returns_totals(wanted).withColumn("report_month", month_start("billdate")), "returns")
    write(hourly_sales_from(wanted).withColumn("report_month", month_start("billdate")), "hourly")
    around = sorted({_add_months(m, k) for m in months for k in range(-lookback, lookback + 1)})
    near = store.lines().where(F.col("billdate").between(F.lit(around[0]), F.lit(_month_bounds(around[-1])[1])))
    near = near.where(month_start("billdate").isin(around))
    repeat = repeat_sales_from(visits_from(near, attributes)).where(F.col("month").isin(repeat_months))
    months_with_rows = repeat.withColumn("report_month", F.col("month"))
    write(months_with_rows, "repeatcustomer")


# -- jobs over a folder of tables -------------------------------------------------------


def daily_reports(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """One day's scorecard, returns, repeat-customer and hourly tables, filed by period."""
    run_date = run_date or latest_run_date(spark, root)
    return run_daily_reports(spark, root, run_date, run_folder(spark, "daily_reports"))


def incremental_sales_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load every dump file, in month order, into a stored clean table; return per-file totals."""
    store = CleanLineStore(spark, store_root or run_folder(spark, "clean_line_store"))
    raw = read_table(spark, root, "sales_detail")
    store.load(raw, dump_files_in_order(raw))
    return store.totals()


def incremental_report_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build monthly reports from all but the newest dump, then refresh only what the newest touches.

    A dump is a file of bill lines and one of bill headers; a late header refreshes its month
    as a late line does. Returns the refreshed scorecard table (every month), which equals a full recompute.
    """
    out = out or run_folder(spark, "report_refresh")
    store = CleanLineStore(spark, f"{out}/store")
    raw = read_table(spark, root, "sales_detail")
    files = dump_files_in_order(raw)
    abstract = read_table(spark, root, "sales_abstract")
    is_new = F.coalesce(F.col("source_file").isin([name.replace("_Detail.csv", "_Abstract.csv") for name in files[-1:]]), F.lit(False))
    store.load(raw, files[:-1])
    refresh_reports(spark, store, clean_headers(abstract.where(~is_new)), root, months_touched(store.lines()), f"{out}/reports")
    newest = store.load(raw, files[-1:])
    new_lines = store.lines().where(F.col("source_file").isin(newest))
    touched = months_touched(new_lines.select("billdate").union(clean_headers(abstract.where(is_new)).select("billdate")))
    refresh_reports(spark, store, clean_headers(abstract), root, touched, f"{out}/reports")
    return spark.read.parquet(f"{out}/reports/scorecard")
