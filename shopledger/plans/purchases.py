"""What customers buy: repeat purchases by cohort, products bought together, and
returned goods beside the sales they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.codes import is_return, is_sale
from shopledger.functions.periods import month_start
from shopledger.functions.text import clean_name, with_one_spelling
from shopledger.operators.allocation import allocate_oldest_first
from shopledger.operators.as_of import match_latest
from shopledger.operators.spread import parts_for
from shopledger.schemas import CODES, LedgerCodes, MONEY_SUM


def customer_retention_cohorts(sales: DataFrame, walk_in: str, codes: LedgerCodes = CODES) -> DataFrame:
    """Per month of first purchase, how many customers bought again in each later month, and for how much.

    Spellings of a customer that differ in spacing, case or accent encoding are
    one customer. ``walk_in`` stands for many people and is left out. Lines are
    summed per stored name and month first, so no customer's lines meet in one
    task and names are normalised once a month at most.
    """
    lines = sales.where(is_sale(codes.sale) & F.col("customer").isNotNull() & F.col("doc_ts").isNotNull())
    amount = F.sum(F.coalesce("amount", F.lit(0)))
    stored = lines.groupBy("customer", month_start("doc_ts").alias("month")).agg(amount.alias("amount"))
    named = stored.withColumn("customer", F.lower(clean_name(F.col("customer")))).where(F.col("customer") != walk_in.lower())
    months = named.groupBy("customer", "month").agg(F.sum("amount").alias("amount"))
    # A customer has one row a month here, and the report one row per pair of months.
    first = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer")))
    report = first.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("amount").cast(MONEY_SUM).alias("sale_amount")
    )
    in_first_month = F.when(F.col("month") == F.col("cohort"), F.col("customers"))
    report = report.withColumn("cohort_size", F.max(in_first_month).over(Window.partitionBy("cohort")))
    return report.select(
        "cohort",
        "month",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "sale_amount",
    )


def products_bought_together(sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Every pair of products sold in one document, how often, and how much more often than by chance.

    Pairs come from a join of the distinct (document, product) rows with
    themselves, which adaptive execution can split for a very long document, and
    are counted before they are shuffled.
    """
    lines = sales.where(is_sale(codes.sale) & F.col("doc_no").isNotNull() & F.col("product").isNotNull())
    baskets = lines.select("doc_no", "product").distinct()
    a = baskets.select("doc_no", F.col("product").alias("product_a"))
    b = baskets.select("doc_no", F.col("product").alias("product_b"))
    pairs = a.join(b, "doc_no").where("product_a < product_b").groupBy("product_a", "product_b")
    products = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("docs"))
    total = baskets.select("doc_no").distinct().agg(F.count(F.lit(1))).scalar()
    counted = (
        pairs.agg(F.count(F.lit(1)).alias("docs_together"))
        .join(products.select(F.col("product").alias("product_a"), F.col("docs").alias("docs_a")), "product_a")
        .join(products.select(F.col("product").alias("product_b"), F.col("docs").alias("docs_b")), "product_b")
    )
    by_chance = F.col("docs_a").cast("double") * F.col("docs_b")
    lift = F.col("docs_together").cast("double") * total / by_chance
    return counted.select("product_a", "product_b", "docs_together", "docs_a", "docs_b", lift.alias("lift"))


def returns_with_original_sale(sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Every returned line beside the customer's latest earlier sale of the same product.

    Of sales at the same time the one with the greatest document number and then
    price counts. Returns without such a sale, or without a customer, product or
    time, have NULLs.
    """
    matchable = F.col("customer").isNotNull() & F.col("product").isNotNull() & F.col("doc_ts").isNotNull()
    lines = sales.where(is_return(codes.ret) | (is_sale(codes.sale) & matchable)).select(
        "doc_no",
        "doc_ts",
        "customer",
        "product",
        "quantity",
        "unit_price",
        F.when(is_sale(codes.sale), F.struct("doc_ts", "doc_no", "unit_price")).alias("_sale"),
    )
    matched = match_latest(lines, ["customer", "product"], "doc_ts", "_sale", "_original")
    return matched.where(F.col("_sale").isNull()).select(
        "doc_no",
        "doc_ts",
        "customer",
        "product",
        "quantity",
        "unit_price",
        F.col("_original.doc_no").alias("sale_doc_no"),
        F.col("_original.doc_ts").alias("sale_ts"),
        F.col("_original.unit_price").alias("sale_unit_price"),
        (F.col("unit_price") - F.col("_original.unit_price")).alias("price_difference"),
    )


def returns_allocated_to_sales(sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Every returned unit beside the sold unit it is matched to, oldest first and each unit once.

    Lines need a customer, product, time and a quantity above 0. Spellings that
    differ in case, outer white space or accent encoding are one name. One row per
    return line and sale line it takes from; returned units for which no sale is
    left have NULL sale columns.
    """
    lines = sales.where("customer IS NOT NULL AND product IS NOT NULL AND doc_ts IS NOT NULL AND quantity > 0")
    lines = lines.where(is_return(codes.ret) | is_sale(codes.sale)).withColumn("is_sale", is_sale(codes.sale))
    values = ["doc_no", "doc_ts", "unit_price"]
    lines = with_one_spelling(lines.select("customer", "product", "quantity", "is_sale", *values), "customer", "product")
    found = allocate_oldest_first(
        lines, ["customer", "product"], "is_sale", "doc_ts", ["doc_no", "unit_price", "quantity"], "quantity", ["customer", "product", *values]
    )
    return found.select(
        "demand.customer",
        "demand.product",
        F.col("demand.doc_no").alias("return_doc_no"),
        F.col("demand.doc_ts").alias("return_ts"),
        F.col("demand.unit_price").alias("return_unit_price"),
        F.col("supply.doc_no").alias("sale_doc_no"),
        F.col("supply.doc_ts").alias("sale_ts"),
        F.col("supply.unit_price").alias("sale_unit_price"),
        F.col("quantity").cast("decimal(19,4)").alias("quantity"),
    )


def customer_visits(sales: DataFrame, walk_in: str, hours: int = 24, codes: LedgerCodes = CODES) -> DataFrame:
    """Each customer's purchases grouped into visits: a line ``hours`` or more after the one before begins a new visit.

    ``walk_in`` stands for many people and is left out. Lines are first summed per
    document and time, so a customer's windows hold no single lines.
    """
    lines = sales.where(is_sale(codes.sale) & F.col("customer").isNotNull() & F.col("doc_ts").isNotNull())
    summed = lines.groupBy("customer", "doc_no", "doc_ts").agg(F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))
    named = with_one_spelling(summed, "customer").where((F.col("customer") != "") & (F.col("customer") != walk_in.lower()))
    in_time = Window.partitionBy("customer").orderBy("doc_ts")
    before = F.lag("doc_ts").over(in_time)
    begins = before.isNull() | (F.col("doc_ts") >= before + F.expr(f"make_dt_interval(0, {hours})"))
    numbered = named.withColumn("begins", begins.cast("int"))
    numbered = numbered.withColumn("visit", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    visits = numbered.groupBy("customer", "visit").agg(
        F.min("doc_ts").alias("visit_start"),
        F.max("doc_ts").alias("visit_end"),
        F.count_distinct("doc_no").alias("documents"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
    )
    last_end = F.lag("visit_end").over(Window.partitionBy("customer").orderBy("visit"))
    days = F.datediff(F.to_date("visit_start"), F.to_date(last_end)).alias("days_since_last")
    return visits.select("customer", "visit_start", "visit_end", "documents", "amount", days)


def next_purchase_sequences(sales: DataFrame, walk_in: str, codes: LedgerCodes = CODES) -> DataFrame:
    """Which products customers buy in the purchase right after one with a given product.

    A purchase is a customer's document, at its earliest time. ``share`` is the part
    of the purchases with ``product`` and another purchase after them in which that
    next one has ``next_product``. ``walk_in`` is left out. Only purchases meet in a
    customer's window, each with the set of its products. A purchase gives a few
    pairs for each of its lines, so pairs are dealt to more tasks than lines.
    """
    rows = sales.count()
    needed = ["customer", "product", "doc_no", "doc_ts"]
    lines = sales.where(is_sale(codes.sale)).dropna(subset=needed).select(needed)
    lines = with_one_spelling(lines, "customer", "product").where(F.col("customer") != walk_in.lower())
    purchases = lines.repartition(parts_for(rows), "customer").groupBy("customer", "doc_no").agg(F.min("doc_ts").alias("at"), F.collect_set("product").alias("products"))
    following = F.lead("products").over(Window.partitionBy("customer").orderBy("at", "doc_no"))
    pairs = purchases.withColumn("next_products", following).where("next_products IS NOT NULL")
    pairs = pairs.select("customer", F.explode("products").alias("product"), "next_products")
    followed = pairs.groupBy("product").agg(F.count(F.lit(1)).alias("followed"))
    # Per customer first, so that a frequent pair is counted in many tasks.
    by_customer = pairs.select("customer", "product", F.explode("next_products").alias("next_product"))
    by_customer = by_customer.groupBy("product", "next_product", "customer").agg(F.count(F.lit(1)).alias("times"))
    by_customer = by_customer.repartition(parts_for(4 * rows), "product", "next_product")
    counted = by_customer.groupBy("product", "next_product").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("customers"))
    share = (F.col("times") / F.col("followed")).alias("share")
    # Hashing the products spares sorting the pairs.
    return counted.join(followed.hint("shuffle_hash"), "product").select("product", "next_product", "times", "customers", share)
