"""The repeat-customer report, kept current while dump files stream in.

Each batch stores its visits, one row per customer, day, store and salesperson. A visit decides whether those of the three months after it are repeats, and whether
these months have the history to be reported. So only the months of a batch's visits and the
three after each are computed again, however late the lines come.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_REPEAT, RepeatRules
from shelfwise.functions.dates import month_start
from shelfwise.plans.customers import VISIT_KEY, repeat_sales_from, visits_from
from shelfwise.streaming.dumps import StreamedLines


def months_after(month: dt.date, count: int) -> dt.date:
    years, months = divmod(month.year * 12 + month.month - 1 + count, 12)
    return dt.date(years, months + 1, 1)


class StreamedRepeats(StreamedLines):
    """Landed clean lines with their visits and the repeat-customer report, each by month.

    A batch that is repeated after a stop replaces what it wrote, so nothing counts twice.
    """

    def __init__(self, spark: SparkSession, root: str, attributes: DataFrame, rules: RepeatRules = DEFAULT_REPEAT) -> None:
        super().__init__(spark, root)
        self.attributes, self.rules = attributes, rules

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(batch, batch_id)
        visits = visits_from(self.spark.read.parquet(f"{self.root}/clean/batch={batch_id}"), self.attributes, self.rules)
        path = f"{self.root}/visits/batch={batch_id}"
        # Without their bills, which take a count of distinct numbers and are not in the report.
        visits.select(*VISIT_KEY, "amount", "generic", month_start("billdate").alias("month")).write.mode("overwrite").parquet(path)
        touched = [r["month"] for r in self.spark.read.parquet(path).select("month").distinct().collect()]
        if touched:
            self.refresh(touched)

    def refresh(self, touched: list[dt.date]) -> None:
        """Compute the report anew for the months that visits in ``touched`` bear on, and replace these."""
        back = self.rules.lookback_months
        changed = {months_after(month, k) for month in touched for k in range(back + 1)}
        needed = {months_after(month, -k) for month in changed for k in range(back + 1)}
        visits = self.spark.read.parquet(f"{self.root}/visits").where(F.col("month").isin(sorted(needed)))
        # Lines of one visit may have come in several batches.
        visits = visits.groupBy(*VISIT_KEY).agg(*(F.sum(c).cast("decimal(18,2)").alias(c) for c in ("amount", "generic")))
        report = repeat_sales_from(visits, self.rules).where(F.col("month").isin(sorted(changed)))
        report = report.withColumn("report_month", F.col("month"))
        report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_month").parquet(f"{self.root}/repeats")

    def repeats(self) -> DataFrame:
        """The report as it stands."""
        return self.spark.read.parquet(f"{self.root}/repeats").drop("report_month")
