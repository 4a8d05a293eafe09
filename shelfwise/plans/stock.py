"""Stock reports over batch-wise stock snapshots, and the merged current-stock table.

Reports read one snapshot (by default the latest, found by a scalar subquery so the
snapshot filter is applied at the scan) and join sales or the min/max list on
(storecode, productcode).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.codes import NON_STORE_CODES, SALE, store_number
from shelfwise.functions.dates import month_start, parse_bill_date
from shelfwise.operators.relational import last_by_order
from shelfwise.plans.sales import load_clean_lines
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_table

BATCH_KEY = ["storecode", "productcode", "batchdescription"]
DEMAND_COLUMNS = ["billseries", "billdate", "storecode", "productcode", "quantity"]
VALUE = "decimal(38,2)"


def snapshot_filter(stock: DataFrame, snapshot: dt.date | None) -> Column:
    if snapshot is not None:
        return F.col("snapshot_date") == F.lit(snapshot)
    return F.col("snapshot_date") == stock.agg(F.max("snapshot_date")).scalar()


def snapshot_rows(stock: DataFrame, snapshot: dt.date | None = None) -> DataFrame:
    return stock.where(snapshot_filter(stock, snapshot))


def snapshot_date_of(stock: DataFrame, snapshot: dt.date | None) -> Column:
    return F.lit(snapshot) if snapshot is not None else stock.agg(F.max("snapshot_date")).scalar()


def store_stock_from(stock: DataFrame, snapshot: dt.date | None = None) -> DataFrame:
    """Stock units and value per (storecode, alternatestorecode, productcode) of selling stores."""
    rows = snapshot_rows(stock, snapshot).where(~F.col("alternatestorecode").isin(list(NON_STORE_CODES)))
    rows = rows.withColumn("alt", store_number("alternatestorecode")).where(F.col("alt").isNotNull())
    return rows.groupBy("storecode", F.col("alt").alias("alternatestorecode"), "productcode").agg(
        F.sum("stock").cast("bigint").alias("stock"),
        F.sum(F.col("itemcost") * F.col("stock")).cast(VALUE).alias("value"),
    )


def distinct_minmax(minmax: DataFrame) -> DataFrame:
    """One list row per (storecode, productcode); repeated rows are identical."""
    return minmax.groupBy("storecode", "productcode").agg(
        F.first("minstock").alias("minstock"), F.first("maxstock").alias("maxstock")
    )


def excess_from(stock: DataFrame, minmax: DataFrame, snapshot: dt.date | None = None) -> DataFrame:
    valued = store_stock_from(stock, snapshot)
    listed = distinct_minmax(minmax).withColumn("listed", F.lit(True))
    joined = valued.join(listed, on=["storecode", "productcode"], how="left")
    excess = F.col("stock") - 2 * F.col("maxstock")
    return joined.select(
        "storecode",
        "alternatestorecode",
        "productcode",
        "stock",
        "maxstock",
        F.when(excess > 0, excess).cast("bigint").alias("excess"),
        F.when(F.col("listed"), F.lit("MinMax")).otherwise(F.lit("Non-MinMax")).alias("mm_category"),
    )


def reorder_from(stock: DataFrame, minmax: DataFrame, snapshot: dt.date | None = None) -> DataFrame:
    on_hand = snapshot_rows(stock, snapshot).groupBy("storecode", "productcode").agg(F.sum("stock").alias("stock"))
    listed = distinct_minmax(minmax).where(F.col("minstock") > 0)
    joined = listed.join(on_hand, on=["storecode", "productcode"], how="left").withColumn(
        "stock", F.coalesce(F.col("stock"), F.lit(0)).cast("bigint")
    )
    return joined.where(F.col("stock") < F.col("minstock")).select(
        "storecode",
        "productcode",
        "minstock",
        "maxstock",
        "stock",
        (F.col("maxstock") - F.col("stock")).cast("bigint").alias("order_qty"),
    )


def expiry_risk_from(stock: DataFrame, snapshot: dt.date | None = None, horizon_days: int = 90) -> DataFrame:
    s = snapshot_date_of(stock, snapshot)
    rows = snapshot_rows(stock, snapshot).where(F.col("stock") > 0).withColumn("expiry", parse_bill_date("expirydate"))
    rows = rows.where(F.col("expiry").isNotNull() & (F.col("expiry") <= F.date_add(s, horizon_days)))
    return rows.select(
        "storecode",
        "productcode",
        "batchdescription",
        "expiry",
        F.datediff(F.col("expiry"), s).cast("int").alias("days_left"),
        "stock",
        (F.col("itemcost") * F.col("stock")).cast(VALUE).alias("value"),
    )


def cover_days_from(stock: DataFrame, clean: DataFrame, snapshot: dt.date | None = None, window_days: int = 90) -> DataFrame:
    s = snapshot_date_of(stock, snapshot)
    on_hand = snapshot_rows(stock, snapshot).groupBy("storecode", "productcode").agg(F.sum("stock").cast("bigint").alias("stock"))
    demand = (
        clean.where(
            (F.col("billseries") == SALE)
            & (F.col("billdate") >= F.date_sub(s, window_days - 1))
            & (F.col("billdate") <= s)
        )
        .groupBy("storecode", "productcode")
        .agg(F.sum("quantity").alias("qty"))
    )
    joined = on_hand.join(demand, on=["storecode", "productcode"], how="left")
    daily = (F.coalesce(F.col("qty"), F.lit(0)).cast("double") / F.lit(float(window_days)))
    return joined.select(
        "storecode",
        "productcode",
        "stock",
        daily.alias("daily_qty"),
        F.when(daily != 0, F.col("stock").cast("double") / daily).alias("cover_days"),
    )


def non_moving_value_from(stock: DataFrame, clean: DataFrame, snapshot: dt.date | None = None, months: int = 4) -> DataFrame:
    s = snapshot_date_of(stock, snapshot)
    held = (
        snapshot_rows(stock, snapshot)
        .where(F.col("stock") > 0)
        .groupBy("storecode", "productcode")
        .agg(F.sum("stock").cast("bigint").alias("stock"), F.sum(F.col("itemcost") * F.col("stock")).cast(VALUE).alias("value"))
    )
    first = F.add_months(month_start(s), -(months - 1))
    last = F.last_day(s)
    sold = clean.where(
        (F.col("billseries") == SALE) & (F.col("quantity") > 0) & (F.col("billdate") >= first) & (F.col("billdate") <= last)
    ).select("storecode", "productcode")
    return held.join(sold, on=["storecode", "productcode"], how="left_anti")


# -- merged current-stock table --------------------------------------------------------


def newest_per_batch(rows: DataFrame) -> DataFrame:
    """One row per batch: the one from the newest snapshot."""
    return last_by_order(rows, BATCH_KEY, "snapshot_date", ["snapshot_date", "stock", "itemcost"])


class CurrentStockTable:
    """A stored current-stock table that snapshots are upserted into.

    Each merge writes a new version to a folder of its own and then records it in a small
    ledger table, which decides which folder counts; a stop between the two leaves the
    previous version current, and a rerun repeats the merge. The newest snapshot wins per batch, so merging a snapshot again, or an older
    one after a newer one, changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/_ledger"

    def _ledger(self) -> list:
        try:
            return self.spark.read.parquet(self.ledger_path).orderBy("version").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise

    def current(self) -> DataFrame | None:
        ledger = self._ledger()
        if not ledger:
            return None
        return self.spark.read.parquet(ledger[-1]["path"])

    def merge(self, snapshot: DataFrame, snapshot_date: dt.date) -> None:
        ledger = self._ledger()
        if any(r["snapshot_date"] == snapshot_date for r in ledger):
            return
        rows = snapshot.select(*BATCH_KEY, "snapshot_date", "stock", "itemcost")
        current = self.current()
        merged = newest_per_batch(rows if current is None else current.unionByName(rows))
        version = (ledger[-1]["version"] + 1) if ledger else 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame(
            [(version, snapshot_date, path)], "version bigint, snapshot_date date, path string"
        )
        entry.write.mode("append").parquet(self.ledger_path)

    def table(self) -> DataFrame:
        ledger = self._ledger()
        latest = max(r["snapshot_date"] for r in ledger)
        return self.current().select(
            *BATCH_KEY, "snapshot_date", "stock", "itemcost", (F.col("snapshot_date") < F.lit(latest)).alias("removed")
        )


# -- jobs over a folder of tables -------------------------------------------------------


def stock_valuation(spark: SparkSession, root: str, snapshot: dt.date | None = None) -> DataFrame:
    """Stock units and value per store and product from one snapshot."""
    return store_stock_from(read_table(spark, root, "stock"), snapshot)


def excess_stock(spark: SparkSession, root: str, snapshot: dt.date | None = None) -> DataFrame:
    """Stock above twice the maximum level, and whether the product is on the min/max list."""
    return excess_from(read_table(spark, root, "stock"), read_table(spark, root, "allminmax"), snapshot)


def reorder_candidates(spark: SparkSession, root: str, snapshot: dt.date | None = None) -> DataFrame:
    """Listed store products below their minimum stock, with the quantity to reorder."""
    return reorder_from(read_table(spark, root, "stock"), read_table(spark, root, "allminmax"), snapshot)


def stock_expiry_risk(spark: SparkSession, root: str, snapshot: dt.date | None = None, horizon_days: int = 90) -> DataFrame:
    """Stocked batches expired or expiring within the horizon, with their value."""
    return expiry_risk_from(read_table(spark, root, "stock"), snapshot, horizon_days)


def stock_cover_days(spark: SparkSession, root: str, snapshot: dt.date | None = None) -> DataFrame:
    """Days of demand covered by the snapshot's stock per store and product."""
    return cover_days_from(read_table(spark, root, "stock"), load_clean_lines(spark, root, DEMAND_COLUMNS), snapshot)


def non_moving_stock_value(spark: SparkSession, root: str, snapshot: dt.date | None = None) -> DataFrame:
    """Value of stock in products that sold nothing at the store in the last four months."""
    return non_moving_value_from(read_table(spark, root, "stock"), load_clean_lines(spark, root, DEMAND_COLUMNS), snapshot)


def current_stock_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert every snapshot, in date order, into a stored current-stock table."""
    store = CurrentStockTable(spark, table or run_folder(spark, "current_stock"))
    stock = read_table(spark, root, "stock")
    dates = [r["snapshot_date"] for r in stock.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    for d in dates:
        store.merge(stock.where(F.col("snapshot_date") == F.lit(d)), d)
    return store.table()
