"""Store, salesperson and product trends over the clean bill lines.

Every query aggregates first (partial aggregation runs before the shuffle) and applies
windows only to the aggregated rows: a store's days, a store-month's salespeople or
products, so a window partition never holds raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.codes import RETURN, SALE
from shelfwise.functions.dates import month_start
from shelfwise.plans.customers import month_index
from shelfwise.plans.sales import BILL_KEY, clean_headers, load_clean_lines, load_product_attributes
from shelfwise.sources.tables import read_table

BIG_MONEY = "decimal(28,2)"
# Clean-line columns the trend queries read.
LINE_COLUMNS = [
    "billseries", "billdate", "alternatestorecode", "storecode", "billnumber", "username", "customercode",
    "productcode", "quantity", "amount",
]


def _money_sum(cond: Column | None = None) -> Column:
    value = F.col("amount") if cond is None else F.when(cond, F.col("amount"))
    return F.coalesce(F.sum(value), F.lit(0)).cast(BIG_MONEY)


def store_day_from(clean: DataFrame) -> DataFrame:
    sale, ret = F.col("billseries") == SALE, F.col("billseries") == RETURN
    lines = clean.where(F.col("billseries").isin(SALE, RETURN))
    out = lines.groupBy("alternatestorecode", "billdate").agg(
        _money_sum(sale).alias("sales"),
        _money_sum(ret).alias("returns"),
        F.count_distinct(F.when(sale, F.col("storecode")), F.when(sale, F.col("billnumber"))).alias("bills"),
        F.count_distinct(F.when(ret, F.col("storecode")), F.when(ret, F.col("billnumber"))).alias("return_bills"),
    )
    return out.select(
        "alternatestorecode", "billdate", "sales", "returns", (F.col("sales") + F.col("returns")).cast(BIG_MONEY).alias("net"), "bills", "return_bills"
    )


def month_growth_from(clean: DataFrame) -> DataFrame:
    monthly = (
        clean.where(F.col("billseries").isin(SALE, RETURN))
        .groupBy("alternatestorecode", month_start("billdate").alias("month"))
        .agg(F.sum("amount").cast(BIG_MONEY).alias("net"))
        .withColumn("idx", month_index("month"))
    )
    prev = monthly.select("alternatestorecode", (F.col("idx") + 1).alias("idx"), F.col("net").alias("prev_net"))
    joined = monthly.join(prev, on=["alternatestorecode", "idx"], how="left")
    growth = F.when(F.col("prev_net") != 0, (F.col("net") - F.col("prev_net")).cast("double") / F.col("prev_net").cast("double"))
    return joined.select("alternatestorecode", "month", "net", "prev_net", growth.alias("growth"))


def salesperson_rank_from(clean: DataFrame) -> DataFrame:
    per = (
        clean.where((F.col("billseries") == SALE) & F.col("username").isNotNull())
        .groupBy("alternatestorecode", month_start("billdate").alias("month"), "username")
        .agg(F.sum("amount").cast(BIG_MONEY).alias("amount"), F.count_distinct("storecode", "billnumber").alias("bills"))
    )
    w = Window.partitionBy("alternatestorecode", "month").orderBy(F.col("amount").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def top_products_from(clean: DataFrame, top: int = 10) -> DataFrame:
    per = (
        clean.where(F.col("billseries") == SALE)
        .groupBy("alternatestorecode", month_start("billdate").alias("month"), "productcode")
        .agg(F.sum("amount").cast(BIG_MONEY).alias("amount"), F.sum("quantity").cast("bigint").alias("quantity"))
    )
    w = Window.partitionBy("alternatestorecode", "month").orderBy(F.col("amount").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def generic_share_from(clean: DataFrame, attributes: DataFrame) -> DataFrame:
    lines = (
        clean.where((F.col("billseries") == SALE) & (F.col("amount") > 0))
        .withColumn("username", F.coalesce(F.col("username"), F.lit("0")))
        .join(attributes.select("productcode", "mislabel"), on="productcode", how="left")
    )
    generic = F.coalesce(F.col("mislabel").contains("Generic") | F.col("mislabel").contains("Private"), F.lit(False))
    per = lines.groupBy("alternatestorecode", month_start("billdate").alias("month"), "username").agg(
        _money_sum().alias("amount"), _money_sum(generic).alias("generic")
    )
    return per.withColumn("share", F.col("generic").cast("double") / F.col("amount").cast("double"))


def returns_rate_from(clean: DataFrame) -> DataFrame:
    sale, ret = F.col("billseries") == SALE, F.col("billseries") == RETURN
    per = clean.where(sale | ret).groupBy("productcode", month_start("billdate").alias("month")).agg(
        _money_sum(sale).alias("sold"), (-_money_sum(ret)).cast(BIG_MONEY).alias("returned")
    )
    return per.withColumn(
        "rate", F.when(F.col("sold") != 0, F.col("returned").cast("double") / F.col("sold").cast("double"))
    )


def rolling_7day_from(clean: DataFrame) -> DataFrame:
    daily = (
        clean.where(F.col("billseries") == SALE)
        .groupBy("alternatestorecode", "billdate")
        .agg(F.sum("amount").cast(BIG_MONEY).alias("amount"))
        .withColumn("day", F.datediff(F.col("billdate"), F.lit("1970-01-01").cast("date")))
    )
    w = Window.partitionBy("alternatestorecode").orderBy("day").rangeBetween(-6, 0)
    return daily.select("alternatestorecode", "billdate", "amount", F.sum("amount").over(w).cast(BIG_MONEY).alias("amount_7d"))


def bill_values(clean: DataFrame) -> DataFrame:
    """One row per sale bill with its stratum (store, month) and total amount."""
    return (
        clean.where(F.col("billseries") == SALE)
        .groupBy(*BILL_KEY)
        .agg(F.min("alternatestorecode").alias("alternatestorecode"), F.sum("amount").cast(BIG_MONEY).alias("amount"))
        .withColumn("month", month_start("billdate"))
    )


def basket_size_from(clean: DataFrame) -> DataFrame:
    lines = clean.where(F.col("billseries") == SALE)
    per = lines.groupBy("alternatestorecode", month_start("billdate").alias("month")).agg(
        F.count_distinct(*BILL_KEY).alias("bills"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("total"),
    )
    return per.select(
        "alternatestorecode",
        "month",
        "bills",
        "lines",
        (F.col("lines") / F.col("bills")).cast("double").alias("lines_per_bill"),
        (F.col("total").cast("double") / F.col("bills")).alias("avg_bill"),
    )


def audit_sample_from(clean: DataFrame, seed: int = 7, per_hundred: int = 100) -> DataFrame:
    """Exactly ``max(1, round(n / 100))`` distinct bills per (store, month), uniformly at random.

    Each bill gets a repeatable pseudo-random key from a hash of its identity and the seed.
    Only bills whose key falls under a stratum-specific cut (about three times the share
    needed) are ranked; a stratum that happens to get too few candidates is ranked in
    full, so the sample size is always exact.
    """
    bills = bill_values(clean)
    stratum = ["alternatestorecode", "month"]
    u = (F.xxhash64(F.lit(seed), *[F.col(c) for c in BILL_KEY]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63)))
    keyed = bills.withColumn("u", u)
    sizes = keyed.groupBy(*stratum).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "k", F.greatest(F.lit(1), F.round(F.col("n") / F.lit(per_hundred))).cast("bigint")
    ).withColumn("cut", F.least(F.lit(1.0), (3 * F.col("k") + 10) / F.col("n")))
    with_cut = keyed.join(sizes, on=stratum)
    cands = with_cut.where(F.col("u") < F.col("cut"))
    found = cands.groupBy(*stratum).agg(F.count(F.lit(1)).alias("m"))
    short = sizes.join(found, on=stratum, how="left").where(F.coalesce(F.col("m"), F.lit(0)) < F.col("k")).select(*stratum)
    pool = cands.join(short, on=stratum, how="left_anti").unionByName(with_cut.join(short, on=stratum, how="left_semi"))
    w = Window.partitionBy(*stratum).orderBy("u", *BILL_KEY)
    return pool.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= F.col("k")).select(
        "alternatestorecode", "month", "storecode", "billdate", "billnumber", "amount"
    )


def approx_customers_from(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        clean.where((F.col("billseries") == SALE) & F.col("customercode").isNotNull())
        .groupBy("alternatestorecode", month_start("billdate").alias("month"))
        .agg(F.approx_count_distinct("customercode", rsd).cast("double").alias("customers"))
    )


def approx_quantiles_from(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    bills = bill_values(clean)
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    return bills.groupBy("alternatestorecode", "month").agg(F.count(F.lit(1)).alias("bills"), q.alias("q")).select(
        "alternatestorecode", "month", "bills", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def top_products_overall_from(clean: DataFrame, k: int = 20) -> DataFrame:
    """Most frequently sold products: counts are exact, so every product above N/k lines appears."""
    lines = clean.where(F.col("billseries") == SALE)
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("productcode").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.where(F.col("n") >= total / F.lit(2 * k))
        .orderBy(F.col("n").desc(), "productcode")
        .limit(k)
        .select("productcode", F.col("n").cast("double").alias("lines"))
    )


def reconciliation_from(clean: DataFrame, headers: DataFrame) -> DataFrame:
    lines = clean.where(F.col("billseries") == SALE).groupBy(*BILL_KEY).agg(F.sum("amount").cast(BIG_MONEY).alias("line_amount"))
    heads = headers.select(*BILL_KEY, F.col("amount").alias("header_amount"))
    joined = lines.join(heads, on=BILL_KEY, how="full")
    status = (
        F.when(F.col("header_amount").isNull(), F.lit("missing_header"))
        .when(F.col("line_amount").isNull(), F.lit("missing_lines"))
        .when(F.col("line_amount") != F.col("header_amount"), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(*BILL_KEY, "line_amount", "header_amount", status.alias("status"))


# -- jobs over a folder of tables -------------------------------------------------------


def store_day_net_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales, returns and net sales per store and day."""
    return store_day_from(load_clean_lines(spark, root, LINE_COLUMNS))


def store_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Net sales per store and month with change against the previous calendar month."""
    return month_growth_from(load_clean_lines(spark, root, LINE_COLUMNS))


def salesperson_month_rank(spark: SparkSession, root: str) -> DataFrame:
    """Salespeople ranked by sales within each store and month; ties share a rank."""
    return salesperson_rank_from(load_clean_lines(spark, root, LINE_COLUMNS))


def top_products_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Top ten products by sales per store and month, ties at the tenth place kept."""
    return top_products_from(load_clean_lines(spark, root, LINE_COLUMNS))


def generic_share_by_salesperson(spark: SparkSession, root: str) -> DataFrame:
    """Share of generic medicine in each salesperson's monthly sales."""
    return generic_share_from(load_clean_lines(spark, root, LINE_COLUMNS), load_product_attributes(spark, root))


def returns_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Returned share of each product's monthly sales."""
    return returns_rate_from(load_clean_lines(spark, root, LINE_COLUMNS))


def rolling_7day_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per store with a trailing seven-day total."""
    return rolling_7day_from(load_clean_lines(spark, root, LINE_COLUMNS))


def basket_size_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Bills, lines per bill and average bill value per store and month."""
    return basket_size_from(load_clean_lines(spark, root, LINE_COLUMNS))


def sample_bills_for_audit(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """A repeatable stratified random sample of sale bills per store and month."""
    return audit_sample_from(load_clean_lines(spark, root, LINE_COLUMNS), seed)


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct identified customers per store and month (about 1% error)."""
    return approx_customers_from(load_clean_lines(spark, root, LINE_COLUMNS))


def approx_bill_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of sale bill values per store and month."""
    return approx_quantiles_from(load_clean_lines(spark, root, LINE_COLUMNS))


def approx_top_products(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most frequently sold products over all sale lines."""
    return top_products_overall_from(load_clean_lines(spark, root, LINE_COLUMNS), k)


def bill_header_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each sale bill's line total against its header amount."""
    return reconciliation_from(load_clean_lines(spark, root, LINE_COLUMNS), clean_headers(read_table(spark, root, "sales_abstract")))
