"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps every job's types fixed
whatever the files contain, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "dump_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("row_pos", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "sales_detail": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("row_pos", T.LongType()),
            T.StructField("alternatestorecode", T.StringType()),
            T.StructField("storecode", T.LongType()),
            T.StructField("storename", T.StringType()),
            T.StructField("billdate", T.StringType()),
            T.StructField("billtime", T.StringType()),
            T.StructField("billseries", T.StringType()),
            T.StructField("billnumber", T.StringType()),
            T.StructField("customercode", T.LongType()),
            T.StructField("customername", T.StringType()),
            T.StructField("salesmanname", T.StringType()),
            T.StructField("productcode", T.LongType()),
            T.StructField("productname", T.StringType()),
            T.StructField("batch", T.StringType()),
            T.StructField("department", T.StringType()),
            T.StructField("promotionname", T.StringType()),
            T.StructField("quantity", T.LongType()),
            T.StructField("amount", MONEY),
            T.StructField("tax", MONEY),
            T.StructField("costofsale", MONEY),
            T.StructField("basevalue", MONEY),
        ]
    ),
    "sales_abstract": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("row_pos", T.LongType()),
            T.StructField("alternatestorecode", T.StringType()),
            T.StructField("storecode", T.LongType()),
            T.StructField("storename", T.StringType()),
            T.StructField("billdate", T.StringType()),
            T.StructField("billseries", T.StringType()),
            T.StructField("billnumber", T.StringType()),
            T.StructField("customercode", T.LongType()),
            T.StructField("new_customer_type", T.StringType()),
            T.StructField("amount", MONEY),
        ]
    ),
    "mismapping": T.StructType(
        [
            T.StructField("productcode", T.LongType()),
            T.StructField("mislabel", T.StringType()),
            T.StructField("row_pos", T.LongType()),
        ]
    ),
    "chroniclist": T.StructType(
        [
            T.StructField("productcode", T.LongType()),
            T.StructField("acutechronic", T.StringType()),
            T.StructField("row_pos", T.LongType()),
        ]
    ),
    "multivitamin": T.StructType([T.StructField("productcode", T.LongType())]),
    "allminmax": T.StructType(
        [
            T.StructField("storecode", T.LongType()),
            T.StructField("productcode", T.LongType()),
            T.StructField("minstock", T.LongType()),
            T.StructField("maxstock", T.LongType()),
        ]
    ),
    "stock": T.StructType(
        [
            T.StructField("snapshot_date", T.DateType()),
            T.StructField("storecode", T.LongType()),
            T.StructField("alternatestorecode", T.StringType()),
            T.StructField("storename", T.StringType()),
            T.StructField("productcode", T.LongType()),
            T.StructField("productname", T.StringType()),
            T.StructField("batchdescription", T.StringType()),
            T.StructField("expirydate", T.StringType()),
            T.StructField("department", T.StringType()),
            T.StructField("class", T.StringType()),
            T.StructField("stock", T.LongType()),
            T.StructField("itemcost", MONEY),
        ]
    ),
    "voucher_rows": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("row_pos", T.LongType()),
            T.StructField("cells", T.ArrayType(T.StringType())),
        ]
    ),
    "ledger_rows": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("row_pos", T.LongType()),
            T.StructField("vch_date", T.DateType()),
            T.StructField("particulars", T.StringType()),
            T.StructField("unnamed_2", T.StringType()),
            T.StructField("unnamed_3", T.StringType()),
            T.StructField("vch_type", T.StringType()),
            T.StructField("vch_no", T.StringType()),
            T.StructField("debit", MONEY),
            T.StructField("credit", MONEY),
        ]
    ),
    "name_master": T.StructType(
        [
            T.StructField("master_kind", T.StringType()),
            T.StructField("row_pos", T.LongType()),
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
        ]
    ),
    "tax_treatment": T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("treatment", T.StringType()),
            T.StructField("row_pos", T.LongType()),
        ]
    ),
    "delivery_log": T.StructType(
        [
            T.StructField("attempt_id", T.LongType()),
            T.StructField("doc_type", T.StringType()),
            T.StructField("document_number", T.StringType()),
            T.StructField("attempted_at", T.TimestampNTZType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("response_body", T.StringType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
