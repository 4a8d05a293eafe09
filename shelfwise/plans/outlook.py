"""Forward-looking views built from the same aggregates as the reports.

* ``segments_from``: recency, frequency and spend scored 1-5 against cut points taken from
  all customers (approximate quantiles, one small aggregate), then named segments.
* ``demand_forecast_from``: next month's quantity per store and product as the mean of
  the last three calendar months, months without sales counting as zero.
* ``repeat_propensity_from``: each new customer's chance of visiting the same store again
  within three months, estimated as the observed return rate of earlier new customers of
  the same store and first-bill value band whose three-month window has fully passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.codes import SALE
from shelfwise.plans.customers import CUSTOMER_COLUMNS, month_index, rfm_from
from shelfwise.plans.sales import BILL_KEY, load_clean_headers, load_clean_lines

def _score(value: Column, cuts: Column, higher_is_better: bool = True) -> Column:
    """1-5 from the number of the four quintile cut points at or below the value."""
    below = sum(F.when(value >= F.get(cuts, i), F.lit(1)).otherwise(F.lit(0)) for i in range(4))
    score = below + 1
    return (score if higher_is_better else F.lit(6) - score).cast("int")


# Segment rules on the 1-5 scores (recency r, frequency f), first match wins:
# Champions r>=4 and f>=4; Loyal f>=4; New r>=4 and a single bill; At risk r<=2 and f>=3;
# Hibernating r<=2; everyone else Regular.
def segments_from(rfm: DataFrame) -> DataFrame:
    cuts = rfm.agg(
        F.percentile_approx("recency_days", [0.2, 0.4, 0.6, 0.8], 10_000).alias("r"),
        F.percentile_approx("frequency", [0.2, 0.4, 0.6, 0.8], 10_000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), [0.2, 0.4, 0.6, 0.8], 10_000).alias("m"),
    )
    r_cuts = cuts.select("r").scalar()
    f_cuts = cuts.select("f").scalar()
    m_cuts = cuts.select("m").scalar()
    scored = rfm.select(
        "customercode",
        "recency_days",
        "frequency",
        "monetary",
        _score(F.col("recency_days"), r_cuts, higher_is_better=False).alias("r_score"),
        _score(F.col("frequency"), f_cuts).alias("f_score"),
        _score(F.col("monetary").cast("double"), m_cuts).alias("m_score"),
    )
    r, f = F.col("r_score"), F.col("f_score")
    segment = (
        F.when((r >= 4) & (f >= 4), F.lit("Champions"))
        .when(f >= 4, F.lit("Loyal"))
        .when((r >= 4) & (F.col("frequency") == 1), F.lit("New"))
        .when((r <= 2) & (f >= 3), F.lit("At risk"))
        .when(r <= 2, F.lit("Hibernating"))
        .otherwise(F.lit("Regular"))
    )
    return scored.withColumn("segment", segment)


def demand_forecast_from(clean: DataFrame, last_month: dt.date, months: int = 3) -> DataFrame:
    """Mean monthly quantity of the last ``months`` calendar months as next month's forecast."""
    last = dt.date(last_month.year, last_month.month, 1)
    last_idx = last.year * 12 + last.month - 1
    lines = clean.where((F.col("billseries") == SALE) & (F.col("quantity") > 0)).withColumn("idx", month_index("billdate"))
    recent = lines.where((F.col("idx") > last_idx - months) & (F.col("idx") <= last_idx))
    per = recent.groupBy("alternatestorecode", "productcode").agg(
        F.sum("quantity").alias("qty"), F.count_distinct("idx").alias("months_sold")
    )
    y, m = divmod(last_idx + 1, 12)
    return per.select(
        "alternatestorecode",
        "productcode",
        F.lit(dt.date(y, m + 1, 1)).alias("forecast_month"),
        F.col("months_sold").cast("int").alias("months_sold"),
        F.bround(F.col("qty").cast("double") / F.lit(float(months)), 2).alias("forecast_qty"),
    )


def _value_band(amount: Column) -> Column:
    return (
        F.when(amount < 150, F.lit("<150"))
        .when(amount <= 300, F.lit("150-300"))
        .when(amount < 500, F.lit("300-500"))
        .otherwise(F.lit(">=500"))
    )


def repeat_propensity_from(clean: DataFrame, headers: DataFrame, as_of: dt.date, window_months: int = 3) -> DataFrame:
    """Score each new customer's first bill with the return rate of comparable earlier customers.

    Comparable are customers of the same store and value band or, if there are none yet, of
    the same band; the score is null while no such customer's window has closed.
    """
    sales = clean.where((F.col("billseries") == SALE) & F.col("customercode").isNotNull())
    new_bills = headers.where(F.col("newcustomertype") == "NEW").select(*BILL_KEY)
    bills = sales.join(new_bills, on=BILL_KEY, how="left_semi").groupBy(*BILL_KEY).agg(
        F.min("alternatestorecode").alias("alternatestorecode"),
        F.min("customercode").alias("customercode"),
        F.sum("amount").alias("value"),
    )
    firsts = bills.groupBy("alternatestorecode", "customercode").agg(
        F.min(F.struct("billdate", "value")).alias("first")
    ).select("alternatestorecode", "customercode", F.col("first")["billdate"].alias("first_bill"), _value_band(F.col("first")["value"]).alias("band"))
    visits = sales.select("alternatestorecode", "customercode", "billdate").distinct()
    returned = (
        firsts.join(visits, on=["alternatestorecode", "customercode"])
        .where((F.col("billdate") > F.col("first_bill")) & (F.col("billdate") <= F.add_months(F.col("first_bill"), window_months)))
        .select("alternatestorecode", "customercode")
        .distinct()
        .withColumn("came_back", F.lit(1))
    )
    labelled = firsts.join(returned, on=["alternatestorecode", "customercode"], how="left").withColumn(
        "came_back", F.coalesce(F.col("came_back"), F.lit(0))
    )
    closed = F.add_months(F.col("first_bill"), window_months)
    known = labelled.withColumn("closed", closed).withColumn("came_back", F.when(F.col("closed") <= F.lit(as_of), F.col("came_back")))
    rated = _with_earlier_rate(known, ["alternatestorecode", "band"], "own")
    rated = _with_earlier_rate(rated, ["band"], "band")
    return rated.select(
        "alternatestorecode",
        "customercode",
        "first_bill",
        "band",
        F.coalesce("own_rate", "band_rate").alias("propensity"),
        F.coalesce("own_basis", F.lit(0)).alias("basis"),
        F.col("came_back").cast("boolean").alias("returned"),
    )


def _with_earlier_rate(customers: DataFrame, group: list[str], name: str) -> DataFrame:
    """Add the share of customers of the same group that returned, and their number.

    Only those count whose window closed before this customer's first bill, so nobody's own
    outcome is part of their score. Outcomes are totalled per group and day first, and the
    running totals go over days.
    """
    outcomes = customers.groupBy(*group, F.col("closed").alias("day")).agg(F.sum("came_back").alias("returned"), F.count("came_back").alias("n"))
    asked = customers.select(*group, F.col("first_bill").alias("day")).distinct()
    days = outcomes.unionByName(asked, allowMissingColumns=True).withColumn("number", F.datediff("day", F.lit(dt.date(1970, 1, 1))))
    earlier = Window.partitionBy(*group).orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    basis = F.sum("n").over(earlier)
    rates = days.select(
        *group, F.col("day").alias("first_bill"), F.col("n").isNull().alias("asked"),
        F.try_divide(F.sum("returned").over(earlier), basis).cast("double").alias(f"{name}_rate"), basis.alias(f"{name}_basis"),
    )
    return customers.join(rates.where("asked").drop("asked"), [*group, "first_bill"], "left")


# -- jobs over a folder of tables -------------------------------------------------------


def customer_segments(spark: SparkSession, root: str, as_of: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Identified customers in behaviour segments from recency, frequency and spend scores."""
    return segments_from(rfm_from(load_clean_lines(spark, root, CUSTOMER_COLUMNS), as_of))


def product_demand_forecast(spark: SparkSession, root: str, last_month: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Next month's quantity per store and product from the last three months."""
    lines = load_clean_lines(spark, root, ["billseries", "billdate", "alternatestorecode", "productcode", "quantity"])
    return demand_forecast_from(lines, last_month)


def repeat_propensity(spark: SparkSession, root: str, as_of: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Each new customer's estimated chance of returning to the same store within three months."""
    return repeat_propensity_from(load_clean_lines(spark, root, CUSTOMER_COLUMNS), load_clean_headers(spark, root), as_of)
