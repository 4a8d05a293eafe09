"""Salesperson scorecard: offer, category, new-customer, stocking-list and bill-value measures.

Scorecard lines are clean sale lines with a positive amount inside the period; a missing
salesperson is reported as ``'0'``. Each measure is a per-line ``when`` expression over
attributes attached by joins (product attributes, the bill's header, the chronic cohort,
the store's min/max list), and each report is one grouped aggregation of those lines.

Joins to the product lists carry no broadcast hint: adaptive execution broadcasts them
when their measured size is under the broadcast threshold and falls back to a sort-merge
join (with skew splitting) when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_PERIOD, DEFAULT_RULES, Period, ScorecardRules
from shelfwise.functions.codes import RETURN, SALE, in_band
from shelfwise.operators.relational import flag_members
from shelfwise.plans.sales import BILL_KEY, load_clean_headers, load_clean_lines, load_product_attributes
from shelfwise.session import materialize, run_folder
from shelfwise.sources.sinks import store_report
from shelfwise.sources.tables import read_table

USER_KEY = ["billdate", "alternatestorecode", "storecode", "username"]
# Clean-line columns the scorecard reads.
LINE_COLUMNS = [
    "billseries", "billdate", "alternatestorecode", "storecode", "username", "billnumber", "customercode",
    "productcode", "productname", "department", "promotionname", "quantity", "amount", "costofsale", "basevalue",
]
POOLED_KEY = ["billdate", "alternatestorecode", "username"]

# Measures of the period scorecard, in report order; the value bands follow.
PERIOD_COLUMNS = [
    "amount", "billnumber", "quantity", "newcustbill", "newcustsale", "offersale", "offerqty",
    "brandedotcsale", "brandedotcqty", "brndmedsale", "brndmedqty", "gensale", "genqty", "genotcsale", "genotcqty",
    "genmedsale", "genmedqty", "otcsale", "otcqty", "carrbsale", "carrbqty", "newcustgnrccat", "newcustgenericsale",
    "newchroniccust", "newacutecust", "newchronicgenrccust", "newchroniccustsale", "newacutecustsale",
    "newchronicgenrccustsale", "nonminmaxsale", "mvsale", "mvqty",
]

QTY = "decimal(18,4)"
MONEY = "decimal(18,2)"


def _sum(col: Column, dtype: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


def _contains(col: str, text: str) -> Column:
    return F.coalesce(F.col(col).contains(text), F.lit(False))


def _contains_any(col: str, texts) -> Column:
    cond = F.lit(False)
    for t in texts:
        cond = cond | _contains(col, t)
    return cond


def scorecard_lines(clean: DataFrame, period: Period = DEFAULT_PERIOD, rules: ScorecardRules = DEFAULT_RULES) -> DataFrame:
    """Sale lines with amount > 0 inside the period; carry-bag quantity zeroed, raw kept."""
    carry = F.col("productcode").isin(list(rules.carry_bag_products))
    return (
        clean.where(
            (F.col("billseries") == SALE)
            & (F.col("amount") > 0)
            & F.col("billdate").between(F.lit(period.start), F.lit(period.end))
        )
        .withColumn("username", F.coalesce(F.col("username"), F.lit("0")))
        .withColumn("rawquantity", F.col("quantity"))
        .withColumn("quantity", F.when(carry, F.lit(0).cast("bigint")).otherwise(F.col("quantity")))
        .withColumn("is_carry_bag", carry)
    )


def with_offer_measures(lines: DataFrame, rules: ScorecardRules = DEFAULT_RULES) -> DataFrame:
    """Add ``qty`` (pack-adjusted), ``offersale`` and ``offerqty``."""
    scheme = _contains("promotionname", rules.scheme_marker)
    qty = F.col("quantity").cast(QTY)
    for product, pack in rules.pack_sizes:
        qty = F.when(scheme & (F.col("productcode") == product), (F.col("quantity") / F.lit(pack)).cast(QTY)).otherwise(qty)
    offer = scheme & F.col("productcode").isin(list(rules.offer_products))
    discount = F.col("productcode").isin(list(rules.discount_products)) & _contains("promotionname", rules.discount_marker)
    return (
        lines.withColumn("qty", qty.cast(QTY))
        .withColumn("offersale", F.when(offer, F.col("amount")))
        .withColumn("offerqty", F.when(offer | discount, F.col("qty")))
    )


def with_product_attributes(lines: DataFrame, attributes: DataFrame) -> DataFrame:
    """Attach ``mislabel``, ``therapy`` (unlisted is Acute) and ``is_multivitamin``."""
    attrs = attributes.select(
        "productcode",
        "mislabel",
        F.col("acutechronic").alias("therapy"),
        F.col("multivitamin").alias("is_multivitamin"),
    )
    return (
        lines.join(attrs, on="productcode", how="left")
        .withColumn("therapy", F.coalesce(F.col("therapy"), F.lit(DEFAULT_RULES.acute_label)))
        .withColumn("is_multivitamin", F.coalesce(F.col("is_multivitamin"), F.lit(False)))
    )


def with_category_measures(lines: DataFrame, rules: ScorecardRules = DEFAULT_RULES) -> DataFrame:
    """Add the six overlapping category sale/qty pairs; a line may count in several."""
    label = F.col("mislabel")
    tests = {
        "gen": _contains_any("mislabel", rules.generic_markers),
        "brandedotc": F.coalesce(label.isin(list(rules.branded_otc_labels)), F.lit(False)),
        "genotc": F.coalesce(label.isin(list(rules.generic_otc_labels)), F.lit(False)),
        "genmed": F.coalesce(label.isin(list(rules.generic_medicine_labels)), F.lit(False)),
        "brndmed": F.coalesce(label.isin(list(rules.branded_medicine_labels)), F.lit(False)),
        "otc": _contains("mislabel", rules.otc_marker),
    }
    out = lines.withColumn("is_generic", tests["gen"])
    for name, test in tests.items():
        out = out.withColumn(f"{name}sale", F.when(test, F.col("amount"))).withColumn(f"{name}qty", F.when(test, F.col("qty")))
    return out


def with_new_customer_flag(lines: DataFrame, headers: DataFrame, rules: ScorecardRules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_new``: the bill's clean header says NEW; a bill without a header is not new."""
    flags = headers.select(*BILL_KEY, (F.col("newcustomertype") == rules.new_customer_type).alias("is_new"))
    return lines.join(flags, on=BILL_KEY, how="left").withColumn("is_new", F.coalesce(F.col("is_new"), F.lit(False)))


def with_minmax_flag(lines: DataFrame, minmax: DataFrame) -> DataFrame:
    """Add ``on_minmax``: the store stocks the product by rule (a list row with minstock > 0)."""
    listed = minmax.where(F.col("minstock") > 0).select("storecode", "productcode")
    return flag_members(lines, listed, ["storecode", "productcode"], "on_minmax")


# -- table builders -----------------------------------------------------------------------


def offer_otc_lines(lines: DataFrame, attributes: DataFrame, rules: ScorecardRules = DEFAULT_RULES) -> DataFrame:
    enriched = with_offer_measures(with_product_attributes(lines, attributes), rules)
    otc = _contains("mislabel", rules.otc_marker)
    return enriched.select(
        "source_file",
        "row_pos",
        "billdate",
        "alternatestorecode",
        "username",
        "billnumber",
        "productcode",
        "productname",
        "quantity",
        "amount",
        "offerqty",
        "offersale",
        F.when(otc, F.col("amount")).alias("otcsale"),
        F.when(otc, F.col("qty")).alias("otcqty"),
        "costofsale",
        "basevalue",
    )


def new_customer_totals(lines: DataFrame, headers: DataFrame, rules: ScorecardRules = DEFAULT_RULES) -> DataFrame:
    flagged = with_new_customer_flag(lines, headers, rules)
    new = F.col("is_new")
    return flagged.groupBy(*USER_KEY).agg(
        F.count_distinct(F.when(new, F.col("billnumber"))).alias("newcustbill"),
        F.count_distinct(F.when(new, F.col("customercode"))).alias("newcustcode"),
        _sum(F.when(new, F.col("amount")), MONEY).alias("newcustsale"),
        _sum(F.col("amount"), MONEY).alias("amount"),
    )


def offer_totals(lines: DataFrame, rules: ScorecardRules = DEFAULT_RULES) -> DataFrame:
    measured = with_offer_measures(lines, rules)
    carry = F.col("is_carry_bag")
    return measured.groupBy(*USER_KEY).agg(
        _sum(F.col("quantity"), "bigint").alias("quantity"),
        _sum(F.col("qty"), QTY).alias("qty"),
        _sum(F.col("offersale"), MONEY).alias("offersale"),
        _sum(F.col("offerqty"), QTY).alias("offerqty"),
        _sum(F.when(carry, F.col("amount")), MONEY).alias("carrbsale"),
        _sum(F.when(carry, F.col("rawquantity")), "bigint").alias("carrbqty"),
    )


CATEGORIES = ["gen", "brandedotc", "genotc", "genmed", "brndmed", "otc"]


def category_totals(lines: DataFrame, attributes: DataFrame, rules: ScorecardRules = DEFAULT_RULES) -> DataFrame:
    measured = with_category_measures(with_offer_measures(with_product_attributes(lines, attributes), rules), rules)
    aggs = []
    for name in CATEGORIES:
        aggs.append(_sum(F.col(f"{name}sale"), MONEY).alias(f"{name}sale"))
        aggs.append(_sum(F.col(f"{name}qty"), QTY).alias(f"{name}qty"))
    return measured.groupBy(*USER_KEY).agg(*aggs)


def chronic_split_totals(lines: DataFrame, headers: DataFrame, attributes: DataFrame, rules: ScorecardRules = DEFAULT_RULES) -> DataFrame:
    sums = bill_sums(lines, headers, attributes, None, rules).select(*USER_KEY, "customercode", *COHORT_INPUTS)
    bills = with_cohort_measures(materialize(sums))
    return bills.groupBy(*USER_KEY).agg(
        _customers_when("f_chronic").alias("newchroniccust"),
        _sum(F.col("newchroniccustsale"), MONEY).alias("newchroniccustsale"),
        _customers_when("f_acute").alias("newacutecust"),
        _sum(F.col("newacutecustsale"), MONEY).alias("newacutecustsale"),
        _customers_when("f_chronic_generic").alias("newchronicgenrccust"),
        _sum(F.col("newchronicgenrccustsale"), MONEY).alias("newchronicgenrccustsale"),
    )


def nonminmax_totals(lines: DataFrame, minmax: DataFrame) -> DataFrame:
    flagged = with_minmax_flag(lines, minmax)
    on = F.col("on_minmax")
    return flagged.groupBy(*POOLED_KEY).agg(
        _sum(F.when(~on, F.col("amount")), MONEY).alias("nonminmaxsale"),
        _sum(F.when(on, F.col("amount")), MONEY).alias("minmaxsale"),
    )


def multivitamin_totals(lines: DataFrame, attributes: DataFrame, rules: ScorecardRules = DEFAULT_RULES) -> DataFrame:
    measured = with_offer_measures(with_product_attributes(lines, attributes), rules)
    mv = F.col("is_multivitamin")
    return measured.groupBy(*POOLED_KEY).agg(
        _sum(F.when(mv, F.col("amount")), MONEY).alias("mvsale"),
        _sum(F.when(mv, F.col("qty")), QTY).alias("mvqty"),
    )


def bill_band_counts(lines: DataFrame, rules: ScorecardRules = DEFAULT_RULES) -> DataFrame:
    """Distinct bills per value band per (billdate, alternatestorecode, username).

    Bills are totalled per salesperson and store code first, then banded; bills of two
    store codes sharing an alternate code are pooled by bill number.
    """
    bills = lines.groupBy(*USER_KEY, "billnumber").agg(F.sum("amount").alias("value"))
    counts = [
        F.count_distinct(F.when(in_band(F.col("value"), low, high, lc, hc), F.col("billnumber"))).alias(name)
        for name, low, high, lc, hc in rules.value_bands
    ]
    return bills.groupBy(*POOLED_KEY).agg(*counts)


def bill_product_sums(lines: DataFrame) -> DataFrame:
    keys = USER_KEY + ["billnumber", "productcode", "productname", "department"]
    return lines.groupBy(*keys).agg(
        F.sum("amount").cast(MONEY).alias("amount"),
        F.sum("basevalue").cast(MONEY).alias("basevalue"),
        F.sum("costofsale").cast(MONEY).alias("costofsale"),
        F.count(F.lit(1)).alias("lines"),
    )


USER_SALES_SUMS = [
    "amount",
    "quantity",
    "newcustsale",
    "offersale",
    "offerqty",
    "brandedotcsale",
    "brandedotcqty",
    "brndmedsale",
    "brndmedqty",
    "gensale",
    "genqty",
    "genotcsale",
    "genotcqty",
    "genmedsale",
    "genmedqty",
    "otcsale",
    "otcqty",
    "carrbsale",
    "carrbqty",
    "newcustgenericsale",
    "newchroniccustsale",
    "newacutecustsale",
    "newchronicgenrccustsale",
]
USER_SALES_COUNTS = ["billnumber", "newcustbill", "newcustgnrccat", "newchroniccust", "newacutecust", "newchronicgenrccust"]


def _sum_type(name: str) -> str:
    if name in ("quantity", "carrbqty"):
        return "bigint"
    if name.endswith("qty"):
        return QTY
    return MONEY


# Columns of the bill rows from which the chronic and acute measures follow.
COHORT_INPUTS = ["newcustsale", "newcustgenericsale", "newacutesale", "f_new", "f_new_generic", "f_new_acute", "f_new_chronic"]


def bill_sums(
    lines: DataFrame,
    headers: DataFrame,
    attributes: DataFrame,
    minmax: DataFrame | None = None,
    rules: ScorecardRules = DEFAULT_RULES,
    cohort_scope: tuple[str, ...] = (),
) -> DataFrame:
    """The scorecard lines reduced to one row per (user key, bill, customer).

    The six distinct counts of the scorecard would make Spark expand every line six-fold;
    sums and "any line qualifies" flags per bill leave the distinct counts far fewer rows.
    """
    enriched = with_category_measures(with_offer_measures(with_product_attributes(lines, attributes), rules), rules)
    flagged = with_new_customer_flag(enriched, headers, rules)
    if minmax is not None:
        flagged = with_minmax_flag(flagged, minmax)
    carry, new = F.col("is_carry_bag"), F.col("is_new")
    identified = new & F.col("customercode").isNotNull()
    flags = {
        "f_new": new,
        "f_new_generic": identified & F.col("is_generic"),
        "f_new_acute": identified & (F.col("therapy") == rules.acute_label),
        "f_new_chronic": identified & (F.col("therapy") == rules.chronic_label),
    }
    measures = {
        **{name: F.col(name) for name in ["amount", "quantity", "offersale", "offerqty"]},
        **{f"{c}{m}": F.col(f"{c}{m}") for c in CATEGORIES for m in ("sale", "qty")},
        "carrbsale": F.when(carry, F.col("amount")),
        "carrbqty": F.when(carry, F.col("rawquantity")),
        "newcustsale": F.when(new, F.col("amount")),
        "newcustgenericsale": F.when(flags["f_new_generic"], F.col("amount")),
        "newacutesale": F.when(flags["f_new_acute"], F.col("amount")),
        "mvsale": F.when(F.col("is_multivitamin"), F.col("amount")),
        "mvqty": F.when(F.col("is_multivitamin"), F.col("qty")),
    }
    if minmax is not None:
        measures["nonminmaxsale"] = F.when(~F.col("on_minmax"), F.col("amount"))
    return flagged.groupBy(*cohort_scope, *USER_KEY, "billnumber", "customercode").agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()],
        *[F.max(expr).alias(name) for name, expr in flags.items()],
    )


def with_cohort_measures(bills: DataFrame, cohort_scope: tuple[str, ...] = ()) -> DataFrame:
    """Add the measures of new chronic and acute customers to rows of ``bill_sums``.

    A customer with a NEW line of a chronic product anywhere in the period is chronic on all
    bills. ``cohort_scope`` names columns that separate periods computed together (for example
    a report month), so each keeps its own cohort. ``bills`` is read twice, so it should be stored.
    """
    flagged = flag_members(bills, bills.where(F.col("f_new_chronic")), [*cohort_scope, "customercode"], "in_cohort")
    cohort = F.col("in_cohort")
    return flagged.withColumns(
        {
            "newchroniccustsale": F.when(cohort, F.col("newcustsale")),
            "newacutecustsale": F.when(~cohort, F.col("newacutesale")),
            "newchronicgenrccustsale": F.when(cohort, F.col("newcustgenericsale")),
            "f_chronic": cohort & F.col("f_new"),
            "f_acute": ~cohort & F.col("f_new_acute"),
            "f_chronic_generic": cohort & F.col("f_new_generic"),
        }
    )


def _customers_when(flag: str) -> Column:
    return F.count_distinct(F.when(F.col(flag), F.col("customercode")))


def users_from_bills(per_bill: DataFrame) -> DataFrame:
    """The 23 sums and 6 distinct counts per user key from rows of ``with_cohort_measures``."""
    return per_bill.groupBy(*USER_KEY).agg(
        F.count_distinct("billnumber").alias("billnumber"),
        F.count_distinct(F.when(F.col("f_new"), F.col("billnumber"))).alias("newcustbill"),
        _customers_when("f_new_generic").alias("newcustgnrccat"),
        _customers_when("f_chronic").alias("newchroniccust"),
        _customers_when("f_acute").alias("newacutecust"),
        _customers_when("f_chronic_generic").alias("newchronicgenrccust"),
        *[_sum(F.col(name), _sum_type(name)).alias(name) for name in USER_SALES_SUMS],
    )


def user_sales_table(
    lines: DataFrame,
    headers: DataFrame,
    attributes: DataFrame,
    rules: ScorecardRules = DEFAULT_RULES,
    cohort_scope: tuple[str, ...] = (),
) -> DataFrame:
    """23 sums and 6 distinct counts per (billdate, alternatestorecode, storecode, username)."""
    bills = materialize(bill_sums(lines, headers, attributes, None, rules, cohort_scope))
    return users_from_bills(with_cohort_measures(bills, cohort_scope))


def scorecard_table(
    lines: DataFrame,
    headers: DataFrame,
    attributes: DataFrame,
    minmax: DataFrame,
    rules: ScorecardRules = DEFAULT_RULES,
    cohort_scope: tuple[str, ...] = (),
) -> DataFrame:
    """User sales joined to the pooled stocking-list, multivitamin and bill-band measures (40 columns).

    The bill-level measures are computed once and checkpointed; the user, pooled and band
    aggregations all read that copy. The pooled measures lack ``storecode`` and so repeat
    on every store code that shares an alternate code, as the chain's scorecard has always
    reported them.
    """
    per_bill = materialize(bill_sums(lines, headers, attributes, minmax, rules, cohort_scope))
    users = users_from_bills(with_cohort_measures(per_bill, cohort_scope))
    pooled = per_bill.groupBy(*POOLED_KEY).agg(
        _sum(F.col("nonminmaxsale"), MONEY).alias("nonminmaxsale"),
        _sum(F.col("mvsale"), MONEY).alias("mvsale"),
        _sum(F.col("mvqty"), QTY).alias("mvqty"),
    )
    bills = per_bill.groupBy(*USER_KEY, "billnumber").agg(F.sum("amount").alias("value"))
    bands = bills.groupBy(*POOLED_KEY).agg(
        *[
            F.count_distinct(F.when(in_band(F.col("value"), low, high, lc, hc), F.col("billnumber"))).alias(name)
            for name, low, high, lc, hc in rules.value_bands
        ]
    )
    band_names = [b[0] for b in rules.value_bands]
    return (
        users.join(pooled, on=POOLED_KEY, how="left")
        .join(bands, on=POOLED_KEY, how="left")
        .select(
            *USER_KEY,
            *USER_SALES_COUNTS,
            *USER_SALES_SUMS,
            "nonminmaxsale",
            "mvsale",
            "mvqty",
            *[F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias(b) for b in band_names],
        )
    )


def period_totals_from(per_bill: DataFrame, rules: ScorecardRules = DEFAULT_RULES) -> DataFrame:
    """One scorecard row per store and salesperson for everything in ``per_bill``, see ``with_cohort_measures``.

    Daily counts can't be added up, as a customer may come on several days, so bills and
    customers are counted over the whole period. Rows are first reduced to one per bill and
    customer, then to one per store and salesperson.
    """
    bill = F.when(F.col("billnumber").isNotNull(), F.struct("storecode", "billdate", "billnumber"))
    user = ["alternatestorecode", "username"]
    value = F.sum("amount").over(Window.partitionBy(*USER_KEY, "billnumber"))
    counts = {
        "billnumber": bill,
        "newcustbill": F.when(F.col("f_new"), bill),
        "newcustgnrccat": F.when(F.col("f_new_generic"), F.col("customercode")),
        "newchroniccust": F.when(F.col("f_chronic"), F.col("customercode")),
        "newacutecust": F.when(F.col("f_acute"), F.col("customercode")),
        "newchronicgenrccust": F.when(F.col("f_chronic_generic"), F.col("customercode")),
        **{name: F.when(in_band(F.col("bill_value"), low, high, lc, hc), bill) for name, low, high, lc, hc in rules.value_bands},
    }
    wide = {MONEY: "decimal(28,2)", QTY: "decimal(28,4)"}
    sums = {**{name: _sum_type(name) for name in USER_SALES_SUMS}, "nonminmaxsale": MONEY, "mvsale": MONEY, "mvqty": QTY}
    totals = per_bill.withColumn("bill_value", value).groupBy(*user).agg(
        *[F.count_distinct(expr).alias(name) for name, expr in counts.items()],
        *[_sum(F.col(name), wide.get(kind, kind)).alias(name) for name, kind in sums.items()],
    )
    return totals.select(*user, *PERIOD_COLUMNS, *[name for name, *_ in rules.value_bands])


# -- jobs over a folder of tables -------------------------------------------------------


def _lines(spark: SparkSession, root: str, period: Period) -> DataFrame:
    return scorecard_lines(load_clean_lines(spark, root, LINE_COLUMNS), period)


def offer_otc_extract(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Line-level offer and OTC measures of the scorecard lines of a period."""
    return offer_otc_lines(_lines(spark, root, period), load_product_attributes(spark, root))


def new_customer_sales(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Sales on bills whose header marks a new customer, per bill date, store and salesperson."""
    return new_customer_totals(_lines(spark, root, period), load_clean_headers(spark, root))


def offer_sales(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Offer, pack-adjusted and carry-bag measures per bill date, store and salesperson."""
    return offer_totals(_lines(spark, root, period))


def category_sales(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Sale and pack-adjusted quantity of six overlapping product categories."""
    return category_totals(_lines(spark, root, period), load_product_attributes(spark, root))


def new_customer_chronic_split(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """New customers split into chronic, acute and chronic-generic buyers."""
    return chronic_split_totals(_lines(spark, root, period), load_clean_headers(spark, root), load_product_attributes(spark, root))


def nonminmax_sales(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Sales of products outside each store's min/max stocking list."""
    return nonminmax_totals(_lines(spark, root, period), read_table(spark, root, "allminmax"))


def multivitamin_sales(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Sale and pack-adjusted quantity of listed multivitamin products."""
    return multivitamin_totals(_lines(spark, root, period), load_product_attributes(spark, root))


def bill_value_bands(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Bills per value band per bill date, store and salesperson."""
    return bill_band_counts(_lines(spark, root, period))


def bill_product_totals(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Amount, base value and cost of sale per bill and product."""
    return bill_product_sums(_lines(spark, root, period))


def user_sales(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The scorecard's core table: 23 sums and 6 distinct counts per bill date, store and salesperson."""
    return user_sales_table(_lines(spark, root, period), load_clean_headers(spark, root), load_product_attributes(spark, root))


def sales_scorecard(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The 40-column salesperson scorecard of a period."""
    return scorecard_table(
        _lines(spark, root, period),
        load_clean_headers(spark, root),
        load_product_attributes(spark, root),
        read_table(spark, root, "allminmax"),
    )


def scorecard_period_totals(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The scorecard of a whole period: one row per store and salesperson."""
    bills = bill_sums(
        _lines(spark, root, period),
        load_clean_headers(spark, root),
        load_product_attributes(spark, root),
        read_table(spark, root, "allminmax"),
    )
    return period_totals_from(with_cohort_measures(materialize(bills)))


def returns_totals(clean: DataFrame) -> DataFrame:
    """Returned bills and amount per (billdate, alternatestorecode, salesmanname), all dates, sign kept."""
    returns = clean.where(F.col("billseries") == RETURN).withColumn("salesmanname", F.coalesce(F.col("username"), F.lit("0")))
    return returns.groupBy("billdate", "alternatestorecode", "salesmanname").agg(
        F.count_distinct("billnumber").alias("billnumber"),
        F.sum("amount").cast(MONEY).alias("amount"),
    )


def returns_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Returns report over all dates, written under the run's folder and returned from there."""
    out = out or run_folder(spark, "returns_summary")
    lines = load_clean_lines(spark, root, ["billseries", "billdate", "alternatestorecode", "username", "billnumber", "amount"])
    return store_report(spark, returns_totals(lines), out, "returns", order_by=["billdate", "alternatestorecode", "salesmanname"])
