"""Customer reports: visits, repeat customers, recency/frequency/value, cohorts.

A *visit* is one (bill date, store, salesperson, customer) with its amount and generic
sale. Repeat detection reduces visits to the distinct months each (store, customer) was
seen, so the lookback window runs over at most one row per month per pair, never over
raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_REPEAT, RepeatRules
from shelfwise.functions.codes import SALE
from shelfwise.functions.dates import month_start
from shelfwise.plans.sales import BILL_KEY, load_clean_lines, load_product_attributes
from shelfwise.session import materialize, run_folder
from shelfwise.sources.sinks import store_report

VISIT_KEY = ["billdate", "alternatestorecode", "username", "customercode"]
VISIT_COLUMNS = ["billseries", *VISIT_KEY, "productcode", "billnumber", "amount"]
CUSTOMER_COLUMNS = ["billseries", "billdate", "alternatestorecode", "storecode", "billnumber", "customercode", "amount"]


def month_index(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c) - 1


def visits_from(clean: DataFrame, attributes: DataFrame, rules: RepeatRules = DEFAULT_REPEAT) -> DataFrame:
    """Customer-day visits of identified customers with a named salesperson."""
    labels = attributes.select("productcode", "mislabel")
    lines = (
        clean.where((F.col("billseries") == SALE) & F.col("username").isNotNull() & F.col("customercode").isNotNull())
        .join(labels, on="productcode", how="left")
    )
    generic = F.when(F.coalesce(F.col("mislabel").isin(list(rules.generic_labels)), F.lit(False)), F.col("amount")).otherwise(F.lit(0))
    return lines.groupBy(*VISIT_KEY).agg(
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.sum(generic).cast("decimal(18,2)").alias("generic"),
        F.count_distinct("billnumber").alias("bills"),
    )


def months_with_history_from(visits: DataFrame, lookback: int = 3) -> DataFrame:
    """Active months whose ``lookback`` preceding calendar months are all active.

    Each month is paired with the indices of its predecessors and equi-joined to the
    active months; a month qualifies when all predecessors matched.
    """
    monthly = visits.groupBy(month_start("billdate").alias("month")).agg(F.count(F.lit(1)).alias("visits"))
    active = monthly.select(month_index("month").alias("prev_idx"))
    wanted = monthly.select(
        "month", "visits", F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("back")
    ).withColumn("prev_idx", month_index("month") - F.col("back"))
    found = wanted.join(active, on="prev_idx", how="inner")
    return found.groupBy("month", "visits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == lookback).select("month", "visits")


def repeat_flags(visits: DataFrame, lookback: int = 3) -> DataFrame:
    """Per (store, customer, month): whether the pair was seen in one of the ``lookback`` months before."""
    seen = visits.select("alternatestorecode", "customercode", month_start("billdate").alias("month")).distinct()
    pair = Window.partitionBy("alternatestorecode", "customercode").orderBy("idx")
    return (
        seen.withColumn("idx", month_index("month"))
        .withColumn("prev_idx", F.lag("idx").over(pair))
        .select(
            "alternatestorecode",
            "customercode",
            "month",
            F.coalesce(F.col("idx") - F.col("prev_idx") <= lookback, F.lit(False)).alias("is_repeat"),
        )
    )


def repeat_sales_from(visits: DataFrame, rules: RepeatRules = DEFAULT_REPEAT) -> DataFrame:
    """Sales to customers already seen at the same store in the previous months.

    ``repeatbills`` counts repeating visits (customer-day-salesperson rows), not bills.
    """
    # Months, flags and totals all read this copy instead of the bill lines.
    visits = materialize(visits)
    months = months_with_history_from(visits, rules.lookback_months).select("month")
    flags = repeat_flags(visits, rules.lookback_months)
    v = visits.withColumn("month", month_start("billdate")).join(months, on="month", how="left_semi")
    v = v.join(flags, on=["alternatestorecode", "customercode", "month"], how="left")
    rep = F.coalesce(F.col("is_repeat"), F.lit(False))
    return v.groupBy("month", "billdate", "alternatestorecode", "username").agg(
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.coalesce(F.sum(F.when(rep, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("repeatsale"),
        F.count(F.when(rep, F.lit(1))).alias("repeatbills"),
        F.coalesce(F.sum(F.when(rep, F.col("generic"))), F.lit(0)).cast("decimal(18,2)").alias("repeatgenericsale"),
    )


def rfm_from(clean: DataFrame, as_of: dt.date) -> DataFrame:
    lines = clean.where(
        (F.col("billseries") == SALE) & F.col("customercode").isNotNull() & (F.col("billdate") <= F.lit(as_of))
    )
    return lines.groupBy("customercode").agg(
        F.max("billdate").alias("last_bill"),
        F.datediff(F.lit(as_of), F.max("billdate")).cast("int").alias("recency_days"),
        F.count_distinct(*BILL_KEY).alias("frequency"),
        F.sum("amount").cast("decimal(28,2)").alias("monetary"),
        F.count_distinct("alternatestorecode").alias("stores"),
    )


def cohort_retention_from(clean: DataFrame) -> DataFrame:
    """Distinct customers per (first-purchase month, months since) with the cohort's size."""
    active = (
        clean.where((F.col("billseries") == SALE) & F.col("customercode").isNotNull())
        .select("customercode", month_start("billdate").alias("month"))
        .distinct()
    )
    first = active.groupBy("customercode").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(first, on="customercode").withColumn(
        "month_offset", (month_index("month") - month_index("cohort_month")).cast("int")
    )
    return (
        offsets.groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("customers"))
        .join(sizes, on="cohort_month")
        .select("cohort_month", "month_offset", "customers", "cohort_size")
    )


# -- month-by-month customer dimension ---------------------------------------------------


def customer_month_partials(clean: DataFrame) -> DataFrame:
    """Per (bill month, customer, store): first/last bill, bills and amount.

    A bill belongs to exactly one bill month, so partials of different months add up to
    the totals of a single pass.
    """
    lines = clean.where((F.col("billseries") == SALE) & F.col("customercode").isNotNull())
    return lines.groupBy(month_start("billdate").alias("bill_month"), "customercode", "alternatestorecode").agg(
        F.min("billdate").alias("first_bill"),
        F.max("billdate").alias("last_bill"),
        F.count_distinct(*BILL_KEY).alias("bills"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    )


def customer_dimension_from_partials(partials: DataFrame) -> DataFrame:
    """Fold stored monthly partials into one row per customer."""
    per_store = partials.groupBy("customercode", "alternatestorecode").agg(
        F.min("first_bill").alias("first_bill"),
        F.max("last_bill").alias("last_bill"),
        F.sum("bills").alias("bills"),
        F.sum("amount").alias("amount"),
    )
    # Home store: most bills; ties go to the smallest code (largest negated code).
    return per_store.groupBy("customercode").agg(
        F.min("first_bill").alias("first_bill"),
        F.max("last_bill").alias("last_bill"),
        F.max(F.struct(F.col("bills"), (-F.col("alternatestorecode")).alias("neg_code")))["neg_code"].alias("neg_home"),
        F.sum("bills").cast("bigint").alias("bills"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    ).select("customercode", "first_bill", "last_bill", (-F.col("neg_home")).alias("home_store"), "bills", "amount")


def merge_customer_month(spark: SparkSession, clean: DataFrame, month: dt.date, table: str) -> None:
    """Merge one bill month into the stored partials table at ``table``.

    The month's partition is replaced, so merging the same month again changes nothing.
    """
    partials = customer_month_partials(clean.where(month_start("billdate") == F.lit(month)))
    (
        partials.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bill_month")
        .parquet(table)
    )


# -- jobs over a folder of tables -------------------------------------------------------


def load_visits(spark: SparkSession, root: str) -> DataFrame:
    return visits_from(load_clean_lines(spark, root, VISIT_COLUMNS), load_product_attributes(spark, root))


def customer_day_totals(spark: SparkSession, root: str) -> DataFrame:
    """Amount, generic sale and distinct bills per bill date, store, salesperson and customer."""
    return load_visits(spark, root)


def months_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Months whose three preceding calendar months all have customer visits."""
    return months_with_history_from(load_visits(spark, root))


def repeat_customer_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repeat-customer report, written under the run's folder and returned from there."""
    out = out or run_folder(spark, "repeat_customer_sales")
    report = repeat_sales_from(load_visits(spark, root))
    return store_report(spark, report, out, "repeatcustomer", order_by=["month", "billdate", "alternatestorecode", "username"])


def customer_rfm(spark: SparkSession, root: str, as_of: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Recency, frequency and monetary value per identified customer as of a date."""
    return rfm_from(load_clean_lines(spark, root, CUSTOMER_COLUMNS), as_of)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers retained per first-purchase month cohort and months since."""
    return cohort_retention_from(load_clean_lines(spark, root, CUSTOMER_COLUMNS))


def customer_dimension_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Build the customer dimension by merging bill months one at a time into a stored table.

    The clean lines of this run are stored by bill month; each merge reads a single month
    and replaces that month's partials, so a rerun on the same table changes nothing.
    """
    table = table or run_folder(spark, "customer_dimension")
    lines = run_folder(spark, "customer_lines")
    clean = load_clean_lines(spark, root, CUSTOMER_COLUMNS).withColumn("bill_month", month_start("billdate"))
    # Rebalanced by month, or each task would write a small file for every month.
    clean.hint("rebalance", "bill_month").write.partitionBy("bill_month").parquet(lines)
    stored = spark.read.parquet(lines)
    months = [r["bill_month"] for r in stored.select("bill_month").distinct().orderBy("bill_month").collect()]
    for month in months:
        merge_customer_month(spark, stored.where(F.col("bill_month") == F.lit(month)).drop("bill_month"), month, f"{table}/partials")
    return customer_dimension_from_partials(spark.read.parquet(f"{table}/partials"))
