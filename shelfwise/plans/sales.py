"""Cleaning of point-of-sale dumps: bill lines, bill headers, product lists, store codes.

Every report reads the clean bill lines produced here. A raw line passes when it has
both store codes, is not a warehouse line, carries an integer (or head-office) store
code, is a sale (``SC``) or return (``SR``), and has a real ``d/M/yyyy`` bill date.
Exact copies of a dump row (same file and position) count once. Failing rows go to a
quarantine with the first rule they break, so clean and quarantined rows together
account for every distinct raw row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.codes import HEAD_OFFICE, INTEGER_TEXT, NON_STORE_CODES, RETURN, SALE, WAREHOUSE, store_number
from shelfwise.functions.dates import DMY4_SHAPE, MONTH_ABBREVIATIONS, dump_file_month, month_start, parse_bill_date
from shelfwise.operators.relational import first_by_order
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_table

ROW_KEY = ["source_file", "row_pos"]
BILL_KEY = ["storecode", "billdate", "billnumber"]

CLEAN_LINE_COLUMNS = [
    "source_file",
    "row_pos",
    "alternatestorecode",
    "storecode",
    "billdate",
    "billtime",
    "billseries",
    "billnumber",
    "customercode",
    "customername",
    "username",
    "productcode",
    "productname",
    "department",
    "promotionname",
    "quantity",
    "amount",
    "tax",
    "costofsale",
    "basevalue",
]


def line_reject_reason(alternatestorecode: Column, storecode: Column, billseries: Column, billdate: Column) -> Column:
    """The first cleaning rule a bill line breaks, or null when it passes."""
    good_date = billdate.rlike(DMY4_SHAPE) & F.try_to_date(billdate, "d/M/yyyy").isNotNull()
    return (
        F.when(alternatestorecode.isNull() | storecode.isNull(), F.lit("missing_store"))
        .when(alternatestorecode == WAREHOUSE, F.lit("excluded_store"))
        .when(~((alternatestorecode == HEAD_OFFICE) | alternatestorecode.rlike(INTEGER_TEXT)), F.lit("bad_store"))
        .when(~billseries.isin(SALE, RETURN), F.lit("other_series"))
        .when(billdate.isNull() | ~good_date, F.lit("bad_date"))
    )


def _with_reason(raw: DataFrame) -> DataFrame:
    """Raw lines with ``reason``: the first cleaning rule each breaks, null when it passes."""
    return raw.withColumn(
        "reason",
        line_reject_reason(F.col("alternatestorecode"), F.col("storecode"), F.col("billseries"), F.col("billdate")),
    )


def typed_lines(passing: DataFrame) -> DataFrame:
    """Clean-line columns of passing raw rows (row-local; no dedupe)."""
    return passing.select(
        "source_file",
        "row_pos",
        store_number(F.col("alternatestorecode")).alias("alternatestorecode"),
        "storecode",
        parse_bill_date(F.col("billdate")).alias("billdate"),
        "billtime",
        "billseries",
        "billnumber",
        "customercode",
        "customername",
        F.col("salesmanname").alias("username"),
        "productcode",
        "productname",
        "department",
        "promotionname",
        "quantity",
        "amount",
        "tax",
        "costofsale",
        "basevalue",
    )


def clean_lines(raw: DataFrame, columns: Sequence[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Typed, validated bill lines (sales and returns), one per distinct dump row.

    Copies of a dump row (same file and position) are identical, so the dedupe is a
    ``distinct`` over the row key and the wanted ``columns`` (all by default): a hash
    aggregation that lets Catalyst push a report's own filters (period, series, amount)
    below the shuffle, while the scan reads only the columns the report uses. Rows are dealt
    by their key first: almost none repeats, so the tasks that read the table would each
    hold a whole split of it in memory and hardly drop a row. With ``partitions`` they are
    dealt to that many tasks; without it, Spark joins small partitions into larger ones.
    """
    typed = typed_lines(_with_reason(raw).where(F.col("reason").isNull()))
    if columns is not None:
        typed = typed.select(*dict.fromkeys([*ROW_KEY, *columns]))
    return typed.repartition(*([partitions] if partitions else []), *ROW_KEY).distinct()


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Distinct dump rows that fail cleaning, with the first failing rule as ``reason``."""
    return (
        _with_reason(raw.select(*ROW_KEY, "alternatestorecode", "storecode", "billseries", "billdate"))
        .where(F.col("reason").isNotNull())
        .select(*ROW_KEY, "reason")
        .distinct()
    )


def write_clean_lines(clean: DataFrame, path: str) -> None:
    """Store clean lines partitioned by bill month; reports then prune by month.

    Rows are rebalanced by month first, or each task would write a small file for every month.
    """
    (
        clean.withColumn("bill_month", month_start("billdate"))
        .hint("rebalance", "bill_month")
        .write.mode("errorifexists")
        .partitionBy("bill_month")
        .parquet(path)
    )


def read_clean_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CLEAN_LINE_COLUMNS)


def clean_headers(raw_abstract: DataFrame) -> DataFrame:
    """One sale header per bill (storecode, billdate, billnumber); the first exported row wins."""
    kept = raw_abstract.where(
        F.col("alternatestorecode").isNotNull()
        & F.col("storecode").isNotNull()
        & F.col("storename").isNotNull()
        & (F.col("billseries") == SALE)
        & (F.col("amount") > 0)
    ).select(
        "storecode",
        parse_bill_date(F.col("billdate")).alias("billdate"),
        "billnumber",
        "row_pos",
        "customercode",
        F.col("new_customer_type").alias("newcustomertype"),
        "amount",
    ).where(F.col("billdate").isNotNull())
    return first_by_order(kept, BILL_KEY, "row_pos", ["customercode", "newcustomertype", "amount"])


def product_attributes_from(mismapping: DataFrame, chroniclist: DataFrame, multivitamin: DataFrame) -> DataFrame:
    """One attribute row per product found in any list; the first listed row wins.

    The three lists are tagged and unioned, then reduced in a single aggregation:
    ``min(struct(row_pos, value))`` picks the first listed value per product.
    """
    mis = mismapping.select(
        "productcode",
        F.struct("row_pos", "mislabel").alias("mis"),
        F.lit(None).cast("struct<row_pos:bigint,acutechronic:string>").alias("chr"),
        F.lit(False).alias("mv"),
    )
    chronic = chroniclist.select(
        "productcode",
        F.lit(None).cast("struct<row_pos:bigint,mislabel:string>").alias("mis"),
        F.struct("row_pos", "acutechronic").alias("chr"),
        F.lit(False).alias("mv"),
    )
    mv = multivitamin.select(
        "productcode",
        F.lit(None).cast("struct<row_pos:bigint,mislabel:string>").alias("mis"),
        F.lit(None).cast("struct<row_pos:bigint,acutechronic:string>").alias("chr"),
        F.lit(True).alias("mv"),
    )
    return (
        mis.unionByName(chronic)
        .unionByName(mv)
        .where(F.col("productcode").isNotNull())
        .groupBy("productcode")
        .agg(F.min("mis").alias("mis"), F.min("chr").alias("chr"), F.max("mv").alias("multivitamin"))
        .select(
            "productcode",
            F.col("mis")["mislabel"].alias("mislabel"),
            F.coalesce(F.col("chr")["acutechronic"], F.lit("Acute")).alias("acutechronic"),
            "multivitamin",
        )
    )


def load_product_attributes(spark: SparkSession, root: str) -> DataFrame:
    return product_attributes_from(
        read_table(spark, root, "mismapping"),
        read_table(spark, root, "chroniclist"),
        read_table(spark, root, "multivitamin"),
    )


def load_clean_lines(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean lines of the ``sales_detail`` table in ``root``, optionally only some columns.

    Reports group the lines in the tasks that drop the copies, so each task gets a small share.
    """
    return clean_lines(read_table(spark, root, "sales_detail"), columns, int(spark.conf.get("spark.sql.shuffle.partitions")))


def load_clean_headers(spark: SparkSession, root: str) -> DataFrame:
    return clean_headers(read_table(spark, root, "sales_abstract"))


# -- jobs over a folder of tables -------------------------------------------------------


def clean_sales_detail(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the bill-line dumps into a stored table partitioned by bill month.

    Failing rows are written to a quarantine table beside it with their reason. Returns
    the stored clean table.
    """
    out = out or run_folder(spark, "clean_sales_detail")
    raw = read_table(spark, root, "sales_detail")
    write_clean_lines(load_clean_lines(spark, root), f"{out}/clean_lines")
    rejected_lines(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return read_clean_lines(spark, f"{out}/clean_lines")


def sales_detail_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct bill-line row that cleaning refuses, with the first rule it fails."""
    return rejected_lines(read_table(spark, root, "sales_detail"))


def clean_sales_abstract(spark: SparkSession, root: str) -> DataFrame:
    """One clean sale header per bill, the first exported row winning."""
    return load_clean_headers(spark, root)


def product_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Category label, therapy and multivitamin flag per listed product."""
    return load_product_attributes(spark, root)


def store_code_map(spark: SparkSession, root: str) -> DataFrame:
    """Each raw alternate store code with its integer store, exclusion flag and row count."""
    codes = (
        read_table(spark, root, "sales_detail").select("alternatestorecode")
        .unionAll(read_table(spark, root, "sales_abstract").select("alternatestorecode"))
        .unionAll(read_table(spark, root, "stock").select("alternatestorecode"))
        .where(F.col("alternatestorecode").isNotNull())
    )
    return codes.groupBy("alternatestorecode").agg(F.count(F.lit(1)).alias("rows")).select(
        "alternatestorecode",
        store_number(F.col("alternatestorecode")).alias("store"),
        F.col("alternatestorecode").isin(list(NON_STORE_CODES)).alias("excluded"),
        "rows",
    )


def late_lines_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines that arrived in a later monthly dump than their bill month."""
    clean = load_clean_lines(spark, root, ["billdate", *BILL_KEY, "amount"])
    late = clean.select(
        "source_file",
        month_start("billdate").alias("bill_month"),
        dump_file_month("source_file").alias("file_month"),
        *BILL_KEY,
        "amount",
    ).where(F.col("bill_month") < F.col("file_month"))
    return late.groupBy("source_file", "bill_month").agg(
        F.first("file_month").alias("file_month"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(*BILL_KEY).alias("bills"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
    )


def dump_file_names(month: dt.date, months_back: int = 3, kind: str = "Detail") -> list[tuple[str, dt.date]]:
    """Names of the monthly dump files for ``month`` and the ``months_back`` before it."""
    names = []
    for back in range(months_back + 1):
        y, m = divmod(month.year * 12 + month.month - 1 - back, 12)
        first = dt.date(y, m + 1, 1)
        names.append((f"WS_{MONTH_ABBREVIATIONS[m]}_{first.year}_{kind}.csv", first))
    return names


def month_window_lines(spark: SparkSession, root: str, month: dt.date = dt.date(2023, 6, 1)) -> DataFrame:
    """Raw lines of a report month and its three predecessors, selected by dump file name.

    The file names are computed on the driver and pushed into the Parquet scan as an
    ``IN`` filter, so only those files' row groups are read.
    """
    names = dump_file_names(month)
    raw = read_table(spark, root, "sales_detail").where(F.col("source_file").isin([n for n, _ in names]))
    return raw.select(*ROW_KEY, dump_file_month("source_file").alias("file_month")).dropDuplicates(ROW_KEY)
