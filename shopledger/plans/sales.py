"""Sales reports: net sales by employee, customer and product, and their
whole-ledger variants.

Every report reads the line-level ledger and keeps its rules:

* a sale is ``HDBB`` or ``HDBL``, a return ``HHTL``, exactly as stored; other
  lines stay in the groups and add 0;
* names group as stored text (no trimming, case folding or normalisation), and
  NULL is a group of its own;
* counts are distinct non-NULL document numbers; repeated rows count each time
  in sums.

Period filters are ranges on ``doc_ts`` so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.codes import is_return, is_sale, signed_amount
from shopledger.functions.display import blank_if_zero, format_number_vi
from shopledger.functions.periods import month_start, restrict_to_period
from shopledger.operators.measures import doc_partials, finish_measures, sales_measures
from shopledger.operators.paging import (
    assign_pages,
    net_order,
    number_rows,
    page_rows,
    page_totals,
    rank_within,
    with_page_flags,
)
from shopledger.schemas import CODES, LedgerCodes, MONEY_SUM

REPORT_COLUMNS = ["sale_docs", "return_docs", "net_amount"]


def _today(as_of):
    return dt.date.today() if as_of is None else as_of


def sales_by_employee(
    sales: DataFrame, period: str = "day", as_of=None, codes: LedgerCodes = CODES
) -> DataFrame:
    """Per employee: sale documents, return documents and net amount in a period.

    ``period`` is ``day``, ``3days`` (two days before ``as_of`` onward, future
    lines included) or ``month`` (the calendar month of ``as_of``). Ordered by
    net amount descending (NULL last), then employee.
    """
    lines = restrict_to_period(sales, period, _today(as_of))
    report = sales_measures(lines, ["employee"], codes.sale, codes.ret)
    return report.select("employee", *REPORT_COLUMNS).orderBy(*net_order(["employee"]))


def sales_by_period_and_employee(sales: DataFrame, grain: str = "day", codes: LedgerCodes = CODES) -> DataFrame:
    """The employee report for every calendar day (``grain='day'``) or month of the ledger."""
    if grain == "month":
        lines, key = sales.withColumn("month", month_start("doc_ts")), "month"
    else:
        lines, key = sales.withColumn("day", F.to_date("doc_ts")), "day"
    report = sales_measures(lines, [key, "employee"], codes.sale, codes.ret)
    return report.select(key, "employee", *REPORT_COLUMNS)


def sales_monthly_by_canonical_employee(sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """The monthly employee report with spellings of one employee merged.

    Names that differ only in spacing, case or accent encoding share one
    canonical form (NFC, trimmed, lower-cased); a document whose lines spell
    its employee differently counts once. ``spellings`` is how many stored
    spellings the row merges. Lines are first combined per (month, spelling,
    document), which spreads a busy employee over all tasks; the canonical names
    are joined to those rows, and both the measures and the spelling counts come
    from them.
    """
    from shopledger.plans.quality import canonical_names

    names = canonical_names(sales, "employee")
    lines = sales.withColumn("month", month_start("doc_ts"))
    partials = doc_partials(lines, ["month", "employee"], codes.sale, codes.ret)
    partials = partials.join(names, F.col("employee") == F.col("_stored"), "left").withColumnRenamed("_canonical", "employee_key")
    # One pass, two grouping sets: per document (measures) and per stored
    # spelling (spelling count), both within (month, canonical name).
    sets = [["month", "employee_key", "doc_no"], ["month", "employee_key", "employee"]]
    both = partials.groupingSets(sets, "month", "employee_key", "doc_no", "employee").agg(
        F.grouping("employee").alias("_per_doc"),
        F.max("_sale").alias("_sale"),
        F.max("_ret").alias("_ret"),
        F.sum("_net").alias("_net"),
    )
    per_doc = F.col("_per_doc") == 1
    has_doc = per_doc & F.col("doc_no").isNotNull()
    out = both.groupBy("month", "employee_key").agg(
        F.count(F.when(~per_doc & F.col("employee").isNotNull(), 1)).alias("spellings"),
        F.count(F.when(has_doc & F.col("_sale"), 1)).alias("sale_docs"),
        F.count(F.when(has_doc & F.col("_ret"), 1)).alias("return_docs"),
        F.sum(F.when(per_doc, F.col("_net"))).cast(MONEY_SUM).alias("net_amount"),
    )
    return out.select(
        "month",
        F.col("employee_key").alias("employee"),
        F.col("spellings").cast("bigint"),
        *REPORT_COLUMNS,
    )


def sales_grand_total(sales: DataFrame, as_of=None, period: str = "month", codes: LedgerCodes = CODES) -> DataFrame:
    """The employee report with one appended total row (always last).

    Employee rows and the total come from one grouping-sets pass over the same
    per-document partials, so the lines are read once. The total is the sum of
    the employees' net amounts with NULL read as 0; its counts are NULL. A
    marker row that adds nothing makes sure the total exists even for a period
    without lines; groups holding only the marker are dropped.
    """
    lines = restrict_to_period(sales, period, _today(as_of))
    partials = doc_partials(lines, ["employee"], codes.sale, codes.ret).withColumn("_real", F.lit(True))
    marker = partials.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in partials.schema.fields if f.name != "_real"],
        F.lit(False).alias("_real"),
    )
    marker = marker.withColumn("_sale", F.lit(False)).withColumn("_ret", F.lit(False))
    has_doc = F.col("doc_no").isNotNull()
    grouped = partials.unionByName(marker).groupingSets([["employee"], []], "employee").agg(
        (F.grouping("employee") == 1).alias("is_total"),
        F.max("_real").alias("_has_lines"),
        F.count(F.when(F.col("_sale") & has_doc, 1)).alias("sale_docs"),
        F.count(F.when(F.col("_ret") & has_doc, 1)).alias("return_docs"),
        F.sum("_net").cast(MONEY_SUM).alias("net_amount"),
    )
    total = F.col("is_total")
    rows = grouped.where(total | F.col("_has_lines")).select(
        "employee",
        F.when(~total, F.col("sale_docs")).alias("sale_docs"),
        F.when(~total, F.col("return_docs")).alias("return_docs"),
        F.when(total, F.coalesce("net_amount", F.lit(0).cast(MONEY_SUM))).otherwise(F.col("net_amount")).alias(
            "net_amount"
        ),
        "is_total",
    )
    return rows.orderBy(F.col("is_total").asc(), *net_order(["employee"]))


def sales_by_customer(
    sales: DataFrame,
    employee: str,
    period: str = "day",
    as_of=None,
    page: int | None = 1,
    page_size: int = 15,
    codes: LedgerCodes = CODES,
) -> DataFrame:
    """One page of the customers of one employee, ranked by net amount.

    The employee name is compared as a bound value, never pasted into SQL text.
    """
    lines = restrict_to_period(sales, period, _today(as_of)).where(F.col("employee") == F.lit(employee))
    report = sales_measures(lines, ["customer"], codes.sale, codes.ret).select("customer", *REPORT_COLUMNS)
    return page_rows(report, net_order(["customer"]), page, page_size)


def sales_by_product(
    sales: DataFrame,
    employee: str,
    customer: str,
    period: str = "day",
    as_of=None,
    page: int | None = 1,
    page_size: int = 15,
    codes: LedgerCodes = CODES,
) -> DataFrame:
    """One page of the products one employee sold to one customer, ranked by net amount.

    Quantities sold and returned are not negated; the mean price is unweighted
    over every line of the product, returns and other types included.
    """
    lines = restrict_to_period(sales, period, _today(as_of)).where(
        (F.col("employee") == F.lit(employee)) & (F.col("customer") == F.lit(customer))
    )
    report = sales_measures(lines, ["product"], codes.sale, codes.ret, quantities=True, prices=True)
    report = report.select("product", "qty_sold", "qty_returned", "avg_unit_price", "net_amount")
    return page_rows(report, net_order(["product"]), page, page_size)


def sales_customer_pages(
    sales: DataFrame,
    employee: str,
    period: str = "month",
    as_of=None,
    page_size: int = 15,
    codes: LedgerCodes = CODES,
) -> DataFrame:
    """Every page of one employee's customer report, numbered, with page count and flags."""
    lines = restrict_to_period(sales, period, _today(as_of)).where(F.col("employee") == F.lit(employee))
    report = sales_measures(lines, ["customer"], codes.sale, codes.ret).select("customer", *REPORT_COLUMNS)
    numbered = number_rows(report, net_order(["customer"]), "row_num", total_as="_n")
    paged = with_page_flags(assign_pages(numbered, page_size), page_size, total_col="_n")
    return paged.select(
        "customer", *REPORT_COLUMNS, "row_num", "page", "page_count", "has_prev", "has_next"
    )


def sales_ranked_customers(
    sales: DataFrame, period: str = "month", as_of=None, page_size: int = 15, codes: LedgerCodes = CODES
) -> DataFrame:
    """The customer report of every employee at once, ranked within each employee and paged."""
    lines = restrict_to_period(sales, period, _today(as_of))
    report = sales_measures(lines, ["employee", "customer"], codes.sale, codes.ret)
    ranked = rank_within(report, ["employee"], net_order(["customer"]))
    return assign_pages(ranked, page_size).select(
        "employee", "customer", *REPORT_COLUMNS, "row_num", "page"
    )


def sales_ranked_products(
    sales: DataFrame, period: str = "month", as_of=None, page_size: int = 15, codes: LedgerCodes = CODES
) -> DataFrame:
    """The product report of every (employee, customer) pair at once, ranked and paged."""
    lines = restrict_to_period(sales, period, _today(as_of))
    report = sales_measures(
        lines, ["employee", "customer", "product"], codes.sale, codes.ret, quantities=True, prices=True
    )
    ranked = rank_within(report, ["employee", "customer"], net_order(["product"]))
    return assign_pages(ranked, page_size).select(
        "employee",
        "customer",
        "product",
        "qty_sold",
        "qty_returned",
        "avg_unit_price",
        "net_amount",
        "row_num",
        "page",
    )


def sales_customer_page_totals(ranked_customers: DataFrame) -> DataFrame:
    """Footer totals of every page of the customer report, per employee."""
    return page_totals(ranked_customers, ["employee"]).select("employee", "page", "rows", "page_net_amount")


def sales_product_page_totals(ranked_products: DataFrame) -> DataFrame:
    """Footer totals of every page of the product report, per (employee, customer)."""
    return page_totals(ranked_products, ["employee", "customer"]).select(
        "employee", "customer", "page", "rows", "page_net_amount"
    )


def sales_hierarchy(sales: DataFrame, period: str = "month", as_of=None, codes: LedgerCodes = CODES) -> DataFrame:
    """The employee → customer → product drill-down as one table of four levels.

    Level 3 per (employee, customer, product), level 2 per (employee, customer),
    level 1 per employee, level 0 one grand row; finer keys are NULL. The lines
    are read and shuffled once into per-(employee, customer, product, document)
    partials; one grouping-sets pass re-combines those per document at every
    level (the document stays in every set, so counts stay distinct), and a
    final aggregate turns them into the measures of each level.
    """
    lines = restrict_to_period(sales, period, _today(as_of))
    keys = ["employee", "customer", "product"]
    p3 = doc_partials(lines, keys, codes.sale, codes.ret, quantities=True, prices=True)
    sets = [keys + ["doc_no"], keys[:2] + ["doc_no"], keys[:1] + ["doc_no"], ["doc_no"]]
    rolled_up = F.grouping("employee") + F.grouping("customer") + F.grouping("product")
    per_level_docs = p3.groupingSets(sets, *keys, "doc_no").agg(
        (F.lit(3) - rolled_up).cast("int").alias("level"),
        F.max("_sale").alias("_sale"),
        F.max("_ret").alias("_ret"),
        F.sum("_net").alias("_net"),
        F.sum("_qs").alias("_qs"),
        F.sum("_qr").alias("_qr"),
        F.sum("_ps").alias("_ps"),
        F.sum("_pc").alias("_pc"),
    )
    out = finish_measures(per_level_docs, ["level", *keys])
    return out.select(
        "level",
        *keys,
        "sale_docs",
        "return_docs",
        "net_amount",
        "qty_sold",
        "qty_returned",
        "avg_unit_price",
    )


def sales_month_over_month(sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Each employee's monthly net amount beside the previous calendar month's.

    The previous row of the employee's months (a window over one row per month)
    is used only when it is the calendar month just before.
    """
    monthly = sales_by_period_and_employee(sales, "month", codes).select("month", "employee", "net_amount")
    w = Window.partitionBy("employee").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_net = F.when(prev_month == F.add_months("month", -1), F.lag("net_amount").over(w))
    out = monthly.select("month", "employee", "net_amount", prev_net.alias("prev_net_amount"))
    return out.withColumn("change", F.col("net_amount") - F.col("prev_net_amount"))


def top_products_by_month(sales: DataFrame, top: int = 10, codes: LedgerCodes = CODES) -> DataFrame:
    """The ``top`` products by net amount in each calendar month.

    The rank filter over a window lets Spark keep only the top rows of each
    month inside every task before the shuffle (a per-group limit).
    """
    per_product = (
        sales.where(F.col("product").isNotNull())
        .groupBy(month_start("doc_ts").alias("month"), "product")
        .agg(F.sum(signed_amount("amount", codes.sale, codes.ret)).cast(MONEY_SUM).alias("net_amount"))
    )
    w = Window.partitionBy("month").orderBy(*net_order(["product"]))
    ranked = per_product.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= top)
    return ranked.select("month", F.col("rank_no").cast("int"), "product", "net_amount")


def customer_first_last_purchase(sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Per customer: first and last purchase time, purchase documents and active days.

    Lines first collapse to (customer, document, day) — a document usually has
    one day — so the two distinct counts run over those few rows.
    """
    lines = sales.where(is_sale(codes.sale) & F.col("customer").isNotNull())
    per_doc_day = lines.groupBy("customer", "doc_no", F.to_date("doc_ts").alias("day")).agg(
        F.min("doc_ts").alias("_first"), F.max("doc_ts").alias("_last")
    )
    return per_doc_day.groupBy("customer").agg(
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.count_distinct("doc_no").alias("sale_docs"),
        F.count_distinct("day").alias("active_days"),
    )


def product_return_rates(sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Per product over the whole ledger: quantities sold and returned and the share returned."""
    report = sales_measures(sales, ["product"], codes.sale, codes.ret, quantities=True)
    rate = F.when(F.col("qty_sold") != 0, F.col("qty_returned").cast("double") / F.col("qty_sold").cast("double"))
    return report.select(
        "product", "qty_sold", "qty_returned", rate.alias("return_rate"), "sale_docs", "return_docs"
    )


def document_type_mix(sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Per stored document type code: lines, documents, money, and how reports treat it."""
    kind = F.when(is_sale(codes.sale), "sale").when(is_return(codes.ret), "return").otherwise("other")
    counts = sales.groupBy("doc_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("doc_no").alias("documents"),
        F.sum("amount").cast(MONEY_SUM).alias("amount_total"),
    )
    return counts.select("doc_type", kind.alias("kind"), "lines", "documents", "amount_total")


def sales_employees_presented(employee_report: DataFrame) -> DataFrame:
    """Display text for the employee report: hidden zero return counts, Vietnamese money."""
    return employee_report.select(
        "employee",
        "sale_docs",
        blank_if_zero("return_docs").alias("return_docs_text"),
        format_number_vi("net_amount").alias("net_text"),
    )
