"""Structured Streaming over arriving dump files.

Dump rows are read as a file stream. Exact copies of a dump row (same file and position)
count once: each batch drops its own copies and those rows whose keys earlier batches have
stored for the same files. There is no time limit, so a dump may arrive however late.

Every micro-batch is written by ``foreachBatch`` into a folder named by its batch id and
replaced when Spark replays that batch after a failure, so each sink is exactly-once.
Reports that count distinct bills store bill-level partial sums per batch; the report is a
roll-up of those partials, so a bill whose lines arrive in different batches counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.codes import RETURN, SALE
from shelfwise.functions.dates import month_start
from shelfwise.plans.hourly import with_hour
from shelfwise.plans.sales import CLEAN_LINE_COLUMNS, ROW_KEY, clean_lines, rejected_lines
from shelfwise.plans.trends import store_day_from
from shelfwise.sources.tables import SCHEMAS


def dump_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw dump rows of the files arriving under ``folder`` (oldest file first)."""
    return (
        spark.readStream.schema(SCHEMAS["sales_detail"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


class StreamedLines:
    """Clean lines and quarantine landed exactly once from a stream of dump files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of the batch that no other batch has stored; its own copies are still among them."""
        stored = self._read("keys")
        if stored is None:
            return batch
        # A batch holds the few files of one trigger; only their keys are read.
        files = [r["source_file"] for r in batch.select("source_file").distinct().collect()]
        earlier = stored.where((F.col("batch") != batch_id) & F.col("source_file").isin(files))
        return batch if earlier.isEmpty() else batch.join(earlier, on=ROW_KEY, how="left_anti")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Whole rows are shuffled once, for the clean lines. All else is made from what is stored then.
        rows = self.new_rows(batch, batch_id)
        clean = self._replaced(clean_lines(rows), "clean", batch_id)
        rejected = self._replaced(rejected_lines(rows), "quarantine", batch_id)
        bills = clean.where(F.col("billseries").isin(SALE, RETURN)).groupBy(
            "alternatestorecode", "billdate", "storecode", "billnumber", "billseries"
        ).agg(F.sum("amount").alias("amount"))
        self._replaced(bills, "bills", batch_id)
        # The hour is tested, not its bucket, or the clock text would be parsed again for each bucket.
        timed = with_hour(clean.where(F.col("billseries").isin(SALE, RETURN))).where(F.col("hour").isNotNull())
        hours = timed.groupBy("alternatestorecode", "billdate", "cat", "billnumber").agg(F.sum("amount").alias("amount"))
        self._replaced(hours, "hourly_bills", batch_id)
        # The keys come last: a batch that stopped before them is repeated as a whole.
        keys = clean.select(*ROW_KEY).unionAll(rejected.select(*ROW_KEY))
        keys.write.mode("overwrite").partitionBy("source_file").parquet(f"{self.root}/keys/batch={batch_id}")

    def _replaced(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write ``df`` as what the batch adds to the table ``name`` and continue from the written rows."""
        path = f"{self.root}/{name}/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def run(self, stream: DataFrame) -> None:
        """Process everything available now, in batches, then stop; resumable from the checkpoint."""
        query = (
            stream.writeStream.foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def lines(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/clean").select(*CLEAN_LINE_COLUMNS)

    def monthly(self) -> DataFrame:
        return self.lines().groupBy(month_start("billdate").alias("month")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(28,2)").alias("amount")
        )

    def store_day(self) -> DataFrame:
        """Store-day sales, returns and bills rolled up from the stored bill partials."""
        bills = self.spark.read.parquet(f"{self.root}/bills").groupBy(
            "alternatestorecode", "billdate", "storecode", "billnumber", "billseries"
        ).agg(F.sum("amount").alias("amount"))
        return store_day_from(bills)

    def hourly(self) -> DataFrame:
        """Hourly cells with at least one counted line, rolled up from the stored partials."""
        cells = self.spark.read.parquet(f"{self.root}/hourly_bills")
        return cells.groupBy("alternatestorecode", "billdate", "cat").agg(
            F.count_distinct("billnumber").alias("billnumber"), F.sum("amount").cast("decimal(18,2)").alias("amount")
        )
