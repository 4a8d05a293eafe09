"""Sales by hour of day.

The hourly report shows every (store, date, hour bucket) cell, empty ones as zero. The
grid is built from the distinct stores (a distributed DataFrame) with the list of dates and
the 17 bucket labels exploded onto each store. The calendar bounds the list of dates, so no
cartesian join is planned and nothing unbounded is held at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.codes import RETURN, SALE, bill_hour, hour_bucket, hour_bucket_labels
from shelfwise.operators.relational import bounded_values
from shelfwise.plans.sales import BILL_KEY, load_clean_lines
from shelfwise.session import materialize, run_folder
from shelfwise.sources.sinks import store_report

# Days from year 1 to 9999: there are no more dates.
CALENDAR_DAYS = 3_652_059
LINE_COLUMNS = ["billseries", "alternatestorecode", "storecode", "billdate", "billtime", "billnumber", "amount"]


def with_hour(lines: DataFrame) -> DataFrame:
    return lines.withColumn("hour", bill_hour("billtime")).withColumn("cat", hour_bucket("hour"))


def _all_cells(lines: DataFrame) -> DataFrame:
    """``hourly_cells``, and lines without a readable time under a null bucket."""
    return with_hour(lines.where(F.col("billseries").isin(SALE, RETURN))).groupBy("alternatestorecode", "billdate", "cat").agg(
        F.count_distinct("billnumber").alias("billnumber"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
    )


def hourly_cells(lines: DataFrame) -> DataFrame:
    """Distinct bills and amount per (store, date, bucket) over lines with a readable time."""
    return _all_cells(lines).where(F.col("cat").isNotNull())


def hourly_grid(cells: DataFrame) -> DataFrame:
    """Every store x date x bucket, stores and dates as found in ``cells``."""
    dates = bounded_values(cells.select("billdate").distinct(), "billdate", CALENDAR_DAYS)
    labels = F.array(*[F.lit(label) for label in hour_bucket_labels()])
    days = cells.select("alternatestorecode").distinct().select("alternatestorecode", F.explode(dates).alias("billdate"))
    return days.select("alternatestorecode", "billdate", F.explode(labels).alias("cat"))


def hourly_sales_from(lines: DataFrame, dense: bool = True) -> DataFrame:
    if not dense:
        return hourly_cells(lines)
    # Stores, dates and cells all come from one stored aggregate, so the lines are read once.
    cells = materialize(_all_cells(lines))
    return hourly_grid(cells).join(cells, on=["alternatestorecode", "billdate", "cat"], how="left").select(
        "alternatestorecode",
        "billdate",
        "cat",
        F.coalesce(F.col("billnumber"), F.lit(0)).cast("bigint").alias("billnumber"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )


def weekday_hour_from(lines: DataFrame) -> DataFrame:
    timed = with_hour(lines.where(F.col("billseries").isin(SALE, RETURN))).where(F.col("hour").isNotNull())
    return timed.groupBy(
        "alternatestorecode",
        (F.weekday("billdate") + 1).cast("int").alias("weekday"),
        F.col("hour").cast("int").alias("hour"),
    ).agg(
        F.count_distinct(*BILL_KEY).alias("bills"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    )


def hourly_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly report with every empty bucket as zero, written under the run's folder."""
    out = out or run_folder(spark, "hourly_sales")
    labels = F.array(*[F.lit(label) for label in hour_bucket_labels()])
    clock_order = ["alternatestorecode", "billdate", F.array_position(labels, F.col("cat"))]
    return store_report(spark, hourly_sales_from(load_clean_lines(spark, root, LINE_COLUMNS)), out, "hourly", order_by=clock_order)


def weekday_hour_sales(spark: SparkSession, root: str) -> DataFrame:
    """Bills and amount per store, weekday (1 Monday to 7 Sunday) and hour of day."""
    return weekday_hour_from(load_clean_lines(spark, root, LINE_COLUMNS))
