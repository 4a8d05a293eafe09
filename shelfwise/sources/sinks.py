"""Report and document sinks.

Reports are stored as Parquet (typed, for downstream jobs) and exported as CSV with a
header (for people). A whole-folder write refuses an existing target, so nothing a caller
already has is removed; only a partition the job itself owns (a report period) is
replaced when a run is repeated.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession


def write_report_csv(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """CSV with a header row at ``path``, which must not exist yet.

    ``order_by`` sorts the export for readers; ordering is applied only here, at the sink,
    never inside the computation.
    """
    if order_by:
        df = df.orderBy(*order_by)
    df.write.mode("errorifexists").option("header", True).csv(path)


def store_report(
    spark: SparkSession, df: DataFrame, folder: str, name: str, csv: bool = True, order_by: list | None = None
) -> DataFrame:
    """Write a report to ``folder/name`` (Parquet, and CSV beside it) and return the stored copy.

    Reading the stored copy back cuts the lineage, so later actions on the returned
    DataFrame do not recompute the report.
    """
    target = f"{folder}/{name}"
    df.write.mode("errorifexists").parquet(target)
    stored = spark.read.parquet(target)
    if csv:
        write_report_csv(stored, f"{folder}/{name}_csv", order_by)
    return stored


def previous_day_period(run_date: dt.date) -> tuple[int, int]:
    """Year and month of the day before ``run_date``: a run on the 1st files under last month."""
    day = run_date - dt.timedelta(days=1)
    return day.year, day.month


def replace_partition(df: DataFrame, root: str, **values: object) -> None:
    """Replace one partition of the table at ``root``, also when ``df`` has no rows.

    ``values`` name the partition columns in order; ``df`` must not hold them. A dynamic
    overwrite would leave the old rows of a partition that has none now.
    """
    escaped = {k: re.sub(r"[\x00-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda m: f"%{ord(m[0]):02X}", str(v)) for k, v in values.items()}
    df.write.mode("overwrite").parquet("/".join([root.rstrip("/"), *(f"{k}={v}" for k, v in escaped.items())]))


def write_period_partitioned(df: DataFrame, root: str, run_date: dt.date) -> None:
    """File ``df`` under ``root/report_year=YYYY/report_month=M`` of the day before the run.

    Only that partition is replaced, so a rerun for the same day overwrites its own output
    and never duplicates it, while other months stay untouched.
    """
    year, month = previous_day_period(run_date)
    replace_partition(df, root, report_year=year, report_month=month)


def write_documents_json(docs: DataFrame, path: str, partition_col: str | None = "doc_type") -> None:
    """Documents as JSON Lines, one file set per document type."""
    writer = docs.write.mode("errorifexists")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.json(path)
