"""VAT reports: customer summaries, document lists with current status, and
document lines.

Only ``HDBB`` (wholesale) counts as a sale here; ``HHTL`` is a return; retail
``HDBL`` and other codes count 0. A date range runs from ``date_from`` 00:00 to
``date_to`` 00:00 inclusive, as the VAT screens filter it.

Status rows are resolved to one row per (customer, doc_no) *before* they are
joined to documents, and documents are summed *before* the join, so repeated
status rows never multiply amounts. The status join is left to adaptive
execution: the status table grows with the ledger, so it is never forced into
a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.codes import is_sale
from shopledger.functions.display import (
    blank_if_zero,
    display_name,
    format_date,
    format_number_vi,
    is_issued,
    text_or_blank,
)
from shopledger.functions.periods import default_date_range, month_start, restrict_to_range
from shopledger.operators.latest import latest_by
from shopledger.operators.measures import sales_measures
from shopledger.operators.paging import (
    assign_pages,
    net_order,
    number_rows,
    number_within,
    page_totals,
    with_page_flags,
)
from shopledger.schemas import CODES, LedgerCodes, MONEY_SUM

SUMMARY_KEYS = ["customer", "tax_id", "invoice_name"]
STATUS_KEYS = ["customer", "doc_no"]


def current_status(status: DataFrame) -> DataFrame:
    """One status row per (customer, doc_no): latest ``updated_at``, then greatest
    ``status``, then greatest ``clerk``. A NULL key is a key of its own."""
    return latest_by(status, STATUS_KEYS, ["updated_at", "status", "clerk"]).select(
        "clerk", "customer", "doc_no", "updated_at", "status"
    )


def vat_customer_summary(
    tax: DataFrame, date_from, date_to, codes: LedgerCodes = CODES, whole_last_day: bool = False
) -> DataFrame:
    """Per (customer, tax_id, invoice_name): wholesale and return documents and
    net amount in the range, largest first."""
    lines = restrict_to_range(tax, date_from, date_to, whole_last_day)
    report = sales_measures(lines, SUMMARY_KEYS, codes.vat_sale, codes.ret)
    return report.select(*SUMMARY_KEYS, "sale_docs", "return_docs", "net_amount").orderBy(*net_order(SUMMARY_KEYS))


def vat_customer_summary_monthly(tax: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """The VAT customer summary per calendar month over the whole ledger."""
    lines = tax.withColumn("month", month_start("doc_ts"))
    report = sales_measures(lines, ["month", *SUMMARY_KEYS], codes.vat_sale, codes.ret)
    return report.select("month", *SUMMARY_KEYS, "sale_docs", "return_docs", "net_amount")


def _document_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer", "doc_no", "doc_ts").agg(F.sum("amount").cast(MONEY_SUM).alias("amount"))


def with_vat_status(documents: DataFrame, status: DataFrame) -> DataFrame:
    """Left-join each document to its current status on (customer, doc_no).

    Equality never matches NULL keys, so such documents get NULL status.
    """
    cur = current_status(status).select("customer", "doc_no", "status", "updated_at")
    return documents.join(cur, STATUS_KEYS, "left")


def vat_documents(tax: DataFrame, status: DataFrame, customer: str, date_from, date_to) -> DataFrame:
    """One customer's documents in the range with their total and current status, newest first.

    A document whose lines carry two times gives two rows; the amount is the
    plain sum of its lines, returns and retail added as stored.
    """
    lines = restrict_to_range(tax, date_from, date_to).where(F.col("customer") == F.lit(customer))
    docs = with_vat_status(_document_totals(lines), status.where(F.col("customer") == F.lit(customer)))
    return docs.select("customer", "doc_no", "doc_ts", "amount", "status", "updated_at").orderBy(
        F.col("doc_ts").desc(), F.col("doc_no").asc_nulls_first()
    )


def vat_documents_default_range(
    tax: DataFrame, status: DataFrame, customer: str, as_of, date_from=None, date_to=None, months: int = 3
) -> DataFrame:
    """:func:`vat_documents` where a blank bound makes the range the last ``months`` months to ``as_of``."""
    lo, hi = default_date_range(date_from, date_to, as_of, months)
    return vat_documents(tax, status, customer, lo, hi)


def vat_documents_with_status(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Every document of ``lines`` with its total and current status (NULL customers included)."""
    return with_vat_status(_document_totals(lines), status).select(
        "customer", "doc_no", "doc_ts", "amount", "status", "updated_at"
    )


def vat_documents_all_customers(tax: DataFrame, status: DataFrame, date_from, date_to) -> DataFrame:
    """Every customer's document totals in the range with current status."""
    return vat_documents_with_status(restrict_to_range(tax, date_from, date_to), status)


def vat_document_lines(tax: DataFrame, doc_no: str) -> DataFrame:
    """The lines of one document number in ``line_id`` order, numbered from 1."""
    lines = tax.where(F.col("doc_no") == F.lit(doc_no))
    numbered = number_within(lines, "doc_no", "line_id", "line_no")
    return numbered.select(
        "line_no", "doc_no", "doc_ts", "customer", "product", "quantity", "unit", "unit_price", "amount"
    ).orderBy("line_no")


def vat_document_lines_all(tax: DataFrame) -> DataFrame:
    """Every line numbered within its document number, with the document total.

    A hot document number (NULL, say) could hold a large share of all lines, so
    lines are numbered per (document, line-id bucket) with bucket offsets, and
    the total adds up the buckets' sums, never a window over a whole document.
    """
    amount = F.coalesce("amount", F.lit(0))
    return number_within(tax, "doc_no", "line_id", "line_no", sums={"doc_total": amount}).select(
        "line_id",
        "line_no",
        "doc_no",
        "doc_ts",
        "customer",
        "product",
        "quantity",
        "unit",
        "unit_price",
        "amount",
        F.col("doc_total").cast(MONEY_SUM),
    )


def vat_document_summaries(tax: DataFrame) -> DataFrame:
    """Per document number: header (customer, time) from its first line, line count and total."""
    docs = tax.where(F.col("doc_no").isNotNull())
    return docs.groupBy("doc_no").agg(
        F.min_by(F.struct("customer", "doc_ts"), "line_id").alias("_head"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce("amount", F.lit(0))).cast(MONEY_SUM).alias("total_amount"),
    ).select("doc_no", "_head.customer", "_head.doc_ts", "lines", "total_amount")


def vat_customer_pages(summary: DataFrame, page_size: int = 10) -> DataFrame:
    """The whole customer summary numbered in report order and cut into pages."""
    numbered = number_rows(summary, net_order(SUMMARY_KEYS), "row_num", total_as="_n")
    paged = with_page_flags(assign_pages(numbered, page_size), page_size, total_col="_n")
    return paged.select(
        *SUMMARY_KEYS,
        "sale_docs",
        "return_docs",
        "net_amount",
        "row_num",
        "page",
        "page_count",
        "has_prev",
        "has_next",
    )


def vat_page_totals(pages: DataFrame) -> DataFrame:
    """Footer total of net amount on each page of the customer summary."""
    return page_totals(pages, []).select("page", "rows", "page_net_amount")


def vat_customers_presented(summary: DataFrame) -> DataFrame:
    return summary.select(
        *SUMMARY_KEYS,
        display_name("customer", "invoice_name").alias("display_name"),
        text_or_blank("tax_id").alias("tax_id_text"),
        blank_if_zero("sale_docs").alias("sale_docs_text"),
        blank_if_zero("return_docs").alias("return_docs_text"),
        format_number_vi("net_amount").alias("net_text"),
    )


def vat_documents_presented(documents: DataFrame) -> DataFrame:
    return documents.select(
        "customer",
        "doc_no",
        "doc_ts",
        is_issued("status").alias("issued"),
        format_date("doc_ts").alias("date_text"),
        format_date("updated_at").alias("vat_date_text"),
        format_number_vi("amount").alias("amount_text"),
    )


def vat_lines_presented(tax: DataFrame) -> DataFrame:
    """Every VAT line with display text and its document total in đồng.

    The per-document total is an aggregate joined back on the document number
    (NULL numbers share one total), not a window over each document.
    """
    totals = tax.groupBy("doc_no").agg(F.sum(F.coalesce("amount", F.lit(0))).alias("_total"))
    totals = totals.select(F.col("doc_no").alias("_doc"), "_total")
    joined = tax.join(totals, tax["doc_no"].eqNullSafe(totals["_doc"]))
    return joined.select(
        "line_id",
        "doc_no",
        text_or_blank("product").alias("product_text"),
        blank_if_zero("quantity", format_number_vi).alias("quantity_text"),
        text_or_blank("unit").alias("unit_text"),
        format_number_vi("unit_price").alias("unit_price_text"),
        format_number_vi("amount").alias("amount_text"),
        format_number_vi("_total", " đ").alias("doc_total_text"),
    )


def _wholesale_documents(tax: DataFrame, codes: LedgerCodes) -> DataFrame:
    lines = tax.where(is_sale(codes.vat_sale) & F.col("customer").isNotNull())
    return lines.groupBy("customer", "doc_no").agg(
        F.min("doc_ts").alias("doc_ts"), F.sum("amount").cast(MONEY_SUM).alias("amount")
    )


def vat_pending_invoices(tax: DataFrame, status: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Wholesale documents whose current status is not exactly 'issued'."""
    docs = with_vat_status(_wholesale_documents(tax, codes), status)
    return docs.where(~is_issued("status")).select("customer", "doc_no", "doc_ts", "amount", "status")


def vat_issue_progress_by_month(tax: DataFrame, status: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Per month of first line: wholesale documents issued, cancelled, without status or other."""
    docs = with_vat_status(_wholesale_documents(tax, codes), status)
    st = F.col("status")
    issued = is_issued("status")
    return docs.groupBy(month_start("doc_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(issued, 1)).alias("issued"),
        F.count(F.when(st == F.lit(codes.cancelled), 1)).alias("cancelled"),
        F.count(F.when(st.isNull(), 1)).alias("no_status"),
        F.count(F.when(st.isNotNull() & (st != F.lit(codes.issued)) & (st != F.lit(codes.cancelled)), 1)).alias(
            "other"
        ),
        F.coalesce(F.sum(F.when(~issued, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("pending_amount"),
    )
