"""Margin statement with subtotals, and returns checked against earlier purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.codes import RETURN, SALE
from shelfwise.functions.dates import month_start
from shelfwise.plans.sales import BILL_KEY, load_clean_lines, load_product_attributes

MARGIN_COLUMNS = ["alternatestorecode", "billseries", *BILL_KEY, "productcode", "basevalue", "costofsale"]
PURCHASE_KEY = ["storecode", "customercode", "productcode"]
WIDE_MONEY = "decimal(28,2)"


def margin_levels(clean: DataFrame, attributes: DataFrame) -> DataFrame:
    """Margin per month, store and category, with a row for each store and month, each month and the total.

    Lines are reduced to one row per bill and category first; the four levels are then
    expanded from these. Without lines there is no row, not even a total.
    """
    category = F.coalesce("mislabel", F.lit("0"))
    labelled = clean.join(attributes.select("productcode", "mislabel"), on="productcode", how="left")
    bills = labelled.groupBy(month_start("billdate").alias("month"), "alternatestorecode", category.alias("category"), *BILL_KEY).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(WIDE_MONEY).alias(c) for c in ("basevalue", "costofsale")],
        F.max(F.col("billseries") == SALE).alias("sold"),
    )
    month, store, label = (F.col(c) for c in ("month", "alternatestorecode", "category"))
    totals = bills.groupingSets([[month, store, label], [month, store], [month], []], month, store, label).agg(
        F.grouping_id().alias("depth"),
        F.sum("basevalue").cast(WIDE_MONEY).alias("basevalue"),
        F.sum("costofsale").cast(WIDE_MONEY).alias("costofsale"),
        F.count_distinct(F.when(F.col("sold"), F.struct(*BILL_KEY))).alias("bills"),
    )
    # The id has a bit for each column that a row is summed over.
    level = F.when(F.col("depth") == 0, "category").when(F.col("depth") == 1, "store").when(F.col("depth") == 3, "month").otherwise("total")
    margin = (F.col("basevalue") - F.col("costofsale")).cast(WIDE_MONEY)
    share = F.when(F.col("basevalue") != 0, margin.cast("double") / F.col("basevalue").cast("double"))
    return totals.select(
        level.alias("level"), "month", "alternatestorecode", "category", "basevalue", "costofsale",
        margin.alias("margin"), share.alias("margin_share"), "bills",
    )


def return_coverage_from(clean: DataFrame) -> DataFrame:
    """Each customer's returns per product and day, against what was bought and returned up to that day.

    Lines are reduced to days before the running totals, so a customer's history of a product
    holds at most one row per calendar day.
    """
    sale = F.col("billseries") == SALE
    back = (F.col("billseries") == RETURN) & (F.col("quantity") < 0)

    def total(when: Column, value: Column | str) -> Column:
        return F.sum(F.when(when, value))

    days = clean.where(F.col("customercode").isNotNull()).groupBy(*PURCHASE_KEY, "billdate").agg(
        total(sale, F.col("quantity")).alias("bought"),
        total(back, -F.col("quantity")).alias("returned"),
        total(back, F.col("amount")).cast(WIDE_MONEY).alias("amount"),
        F.max(F.when(sale & (F.col("quantity") > 0), F.col("billdate"))).alias("bought_on"),
    )
    so_far = Window.partitionBy(*PURCHASE_KEY).orderBy("billdate").rowsBetween(Window.unboundedPreceding, 0)
    running = days.select(
        *PURCHASE_KEY, "billdate", "returned", "amount",
        F.coalesce(F.sum("bought").over(so_far), F.lit(0)).alias("bought_to_date"),
        F.sum("returned").over(so_far).alias("returned_to_date"),
        F.max("bought_on").over(so_far).alias("last_bought"),
    )
    status = (
        F.when(F.col("last_bought").isNull(), "no_purchase")
        .when(F.col("returned_to_date") > F.col("bought_to_date"), "exceeds")
        .otherwise("covered")
    )
    return running.where(F.col("returned").isNotNull()).withColumn("status", status)


# -- jobs over a folder of tables -------------------------------------------------------


def gross_margin_statement(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin per month, store and product category, with subtotals."""
    return margin_levels(load_clean_lines(spark, root, MARGIN_COLUMNS), load_product_attributes(spark, root))


def return_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Returns that the customer's earlier purchases cover, exceed or lack."""
    return return_coverage_from(load_clean_lines(spark, root, ["billseries", *PURCHASE_KEY, "billdate", "quantity", "amount"]))
