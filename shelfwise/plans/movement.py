"""Product movement: four monthly quantities per store and product and a moving status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.codes import HEAD_OFFICE_STORE, SALE
from shelfwise.functions.dates import month_start
from shelfwise.plans.sales import load_clean_lines
from shelfwise.plans.stock import VALUE, distinct_minmax, snapshot_date_of, store_stock_from
from shelfwise.sources.tables import read_table

MONTH_COLUMNS = ["qty_m1", "qty_m2", "qty_m3", "qty_m4"]


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def movement_from(clean: DataFrame, last_month: dt.date, universe: DataFrame | None = None) -> DataFrame:
    """Quantities of the last four months (``qty_m1`` oldest) per store and product.

    One conditional aggregation replaces a pivot: each month column sums the lines of its
    month and stays null when that month has none. ``universe`` (store, product pairs)
    adds rows for listed products that sold nothing, which are then ``Non-Moving``.
    """
    last = dt.date(last_month.year, last_month.month, 1)
    months = [_add_months(last, -3 + i) for i in range(4)]
    end = _add_months(last, 1) - dt.timedelta(days=1)
    lines = clean.where(
        (F.col("billseries") == SALE)
        & (F.col("quantity") > 0)
        & F.col("billdate").between(F.lit(months[0]), F.lit(end))
        & (F.col("alternatestorecode") != HEAD_OFFICE_STORE)
    ).withColumn("month", month_start("billdate"))
    sums = lines.groupBy("alternatestorecode", "productcode").agg(
        *[F.sum(F.when(F.col("month") == F.lit(m), F.col("quantity"))).cast("bigint").alias(c) for m, c in zip(months, MONTH_COLUMNS)]
    )
    if universe is not None:
        pairs = universe.select("alternatestorecode", "productcode").distinct()
        sums = pairs.join(sums, on=["alternatestorecode", "productcode"], how="left")
    return sums.select("alternatestorecode", "productcode", *MONTH_COLUMNS, *_movement_measures())


def _movement_measures() -> list[Column]:
    """Months with sales, mean quantity over them, and whether the product moves."""
    positive = F.filter(F.array(*[F.col(c) for c in MONTH_COLUMNS]), lambda x: x > 0)
    freq = F.size(positive)
    total = F.aggregate(positive, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return [
        freq.cast("int").alias("l4m_freq"),
        F.bround(F.try_divide(total.cast("double"), freq.cast("double")), 2).alias("avg_qty"),
        F.when(freq == 0, F.lit("Non-Moving")).otherwise(F.lit("Moving")).alias("nm_category"),
    ]


def stock_movement_from(clean: DataFrame, stock: DataFrame, minmax: DataFrame, snapshot: dt.date | None = None) -> DataFrame:
    """Movement and stock of each store product that sold in four months or is in stock.

    Sales and stock rows are aggregated together, so a product missing on either side needs
    no outer join, and both are summed before the shuffle.
    """
    day = snapshot_date_of(stock, snapshot)
    sold = clean.where(
        (F.col("billseries") == SALE) & (F.col("quantity") > 0) & (F.col("alternatestorecode") != HEAD_OFFICE_STORE) & (F.col("billdate") <= day)
    )
    age = F.months_between(F.trunc(day, "month"), F.trunc("billdate", "month")).cast("int")
    held = store_stock_from(stock, snapshot).where(F.col("alternatestorecode") != HEAD_OFFICE_STORE)
    rows = sold.select("storecode", "productcode", "quantity", "billdate", age.alias("age")).unionByName(
        held.select("storecode", "productcode", "stock", "value"), allowMissingColumns=True
    )
    totals = rows.groupBy("storecode", "productcode").agg(
        *[F.sum(F.when(F.col("age") == 3 - i, F.col("quantity"))).cast("bigint").alias(c) for i, c in enumerate(MONTH_COLUMNS)],
        F.max("billdate").alias("last_sale"),
        F.coalesce(F.sum("stock"), F.lit(0)).cast("bigint").alias("stock"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(VALUE).alias("value"),
    )
    listed = distinct_minmax(minmax).select("storecode", "productcode", "maxstock", F.lit(True).alias("listed"))
    excess = F.col("stock") - 2 * F.col("maxstock")
    return (
        totals.select("*", *_movement_measures())
        .where((F.col("l4m_freq") > 0) | (F.col("stock") > 0))
        .join(listed, on=["storecode", "productcode"], how="left")
        .select(
            "storecode", "productcode", *MONTH_COLUMNS, "l4m_freq", "avg_qty", "nm_category", "last_sale", "stock", "value",
            F.when(F.col("listed"), F.lit("MinMax")).otherwise(F.lit("Non-MinMax")).alias("mm_category"),
            F.when(excess > 0, excess).cast("bigint").alias("excess"),
        )
    )


def product_movement(spark: SparkSession, root: str, last_month: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Four monthly quantities, months with sales, average quantity and moving status."""
    return movement_from(load_clean_lines(spark, root, ["billseries", "quantity", "billdate", "alternatestorecode", "productcode"]), last_month)


def stock_movement_report(spark: SparkSession, root: str, snapshot: dt.date | None = None) -> DataFrame:
    """Sold and stocked products per store, non-moving ones included, with stock value, excess and last sale."""
    lines = load_clean_lines(spark, root, ["billseries", "quantity", "billdate", "alternatestorecode", "storecode", "productcode"])
    return stock_movement_from(lines, read_table(spark, root, "stock"), read_table(spark, root, "allminmax"), snapshot)
