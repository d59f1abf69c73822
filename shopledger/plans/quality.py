"""Data-quality reports over the ledger: repeated rows, split documents, name
spelling variants, tax-code conflicts, status-table anomalies and the
reconciliation of the VAT lines with the sales ledger.

Unicode normalisation runs in Python (Spark has no built-in), so it is applied
only to the distinct names of a column, never to every ledger row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.text import MAYBE_NOT_NFC, nfc
from shopledger.operators.spread import parts_for
from shopledger.schemas import CODES, LedgerCodes, MONEY_SUM, SALES_LINES

SALES_COLUMNS = [f.name for f in SALES_LINES.fields]
NAME_COLUMNS = ["employee", "customer", "product"]
_EDGE_SPACE = r"^\s|\s$"


def _distinct_lines(sales: DataFrame, count: str) -> DataFrame:
    """Each different ledger row once, with its number of copies in column ``count``.

    Few rows are copies, so they are dealt out as they are: gathering them before
    the shuffle would hold a task's whole share of the files in memory.
    """
    dealt = sales.repartition(parts_for(sales.count()), *SALES_COLUMNS)
    return dealt.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias(count))


def sales_lines_duplicates(sales: DataFrame) -> DataFrame:
    """Groups of ledger rows equal in all nine columns (NULL equal to NULL) that occur more than once."""
    return _distinct_lines(sales, "copies").where(F.col("copies") > 1)


def _rows_with_non_nfc_names(sales: DataFrame) -> DataFrame:
    """``failing_rows``: how many rows hold a name that differs from its NFC form.

    A pattern settles most rows without Python; of the others, each distinct
    combination of names is normalised once.
    """
    maybe, differs = F.lit(False), F.lit(False)
    for c in NAME_COLUMNS:
        maybe = maybe | F.coalesce(F.col(c).rlike(MAYBE_NOT_NFC), F.lit(False))
        differs = differs | F.coalesce(nfc(F.col(c)) != F.col(c), F.lit(False))
    names = sales.where(maybe).groupBy(*NAME_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return names.where(differs).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failing_rows"))


def ledger_quality_report(sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Rows failing each basic quality check, one row per check (0 when none)."""
    known = F.coalesce(F.col("doc_type").isin(*codes.sale, *codes.ret), F.lit(False))
    padded = F.lit(False)
    for c in NAME_COLUMNS:
        padded = padded | F.coalesce(F.col(c).rlike(_EDGE_SPACE), F.lit(False))
    # Compared in units of 1e-4 as whole numbers: decimal(19,4) times
    # decimal(19,4) would otherwise be rounded to fit 38 digits.
    def units(c):
        return (F.col(c) * F.lit(10000)).cast("decimal(38,0)")

    mismatch = (
        F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("amount").isNotNull()
        & ((units("amount") * F.lit(10000)).cast("decimal(38,0)") != (units("quantity") * units("unit_price")))
    )
    # Rows collapse to distinct (row, count) groups first, the only shuffle of
    # full rows; the repeated-row check needs it and the others use it.
    groups = _distinct_lines(sales, "_n")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    checks = {
        "null_employee": F.col("employee").isNull(),
        "null_customer": F.col("customer").isNull(),
        "null_product": F.col("product").isNull(),
        "null_quantity": F.col("quantity").isNull(),
        "null_unit_price": F.col("unit_price").isNull(),
        "null_amount": F.col("amount").isNull(),
        "unknown_doc_type": ~known,
        "padded_name": padded,
        "amount_mismatch": F.coalesce(mismatch, F.lit(False)),
    }
    aggs = [rows_where(cond).alias(name) for name, cond in checks.items()]
    aggs.append(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeated_row"))
    wide = groups.agg(*aggs)
    names = list(checks) + ["repeated_row"]
    pairs = [F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failing_rows")) for n in names]
    stacked = F.explode(F.array(*pairs))
    report = wide.select(stacked.alias("c")).select("c.check_name", "c.failing_rows")
    return report.unionByName(_rows_with_non_nfc_names(sales).select(F.lit("non_nfc_name").alias("check_name"), "failing_rows"))


def sales_documents_split(sales: DataFrame) -> DataFrame:
    """Document numbers whose lines disagree on time, customer, employee or type.

    Lines first collapse to their distinct headers per document. Most documents
    have one and cannot disagree; the distinct counts run over the others only.
    """
    heads = sales.groupBy("doc_no", "doc_ts", "customer", "employee", "doc_type").agg(
        F.count(F.lit(1)).alias("_n")
    )

    def distinct_with_null(c):
        return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")

    several = heads.groupBy(F.col("doc_no").alias("_doc")).agg(F.count(F.lit(1)).alias("_heads")).where("_heads > 1")
    per_doc = heads.join(several, F.col("doc_no").eqNullSafe(F.col("_doc")), "left_semi").groupBy("doc_no").agg(
        F.sum("_n").alias("lines"),
        distinct_with_null("doc_ts").alias("timestamps"),
        distinct_with_null("customer").alias("customers"),
        distinct_with_null("employee").alias("employees"),
        distinct_with_null("doc_type").alias("doc_types"),
    )
    return per_doc.select("doc_no", "lines", "timestamps", "customers", "employees", "doc_types")


def canonical_name(col) -> F.Column:
    """NFC form, edge white space removed, lower-cased: spellings that differ only
    in spacing, case or accent encoding share it."""
    return F.lower(F.regexp_replace(nfc(col), r"^\s+|\s+$", ""))


def canonical_names(sales: DataFrame, column: str) -> DataFrame:
    """Map of each distinct stored value of a name column to its canonical form.

    Python runs once per distinct name; the map is joined back to the lines.
    """
    names = sales.select(F.col(column).alias("_stored")).distinct()
    return names.select("_stored", canonical_name(F.col("_stored")).alias("_canonical"))


def sales_name_variants(sales: DataFrame) -> DataFrame:
    """Employee and customer names stored in several spellings of one canonical name.

    The canonical form is NFC, trimmed of edge white space, lower-cased.
    """
    parts = []
    for column in ("employee", "customer"):
        values = sales.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("_rows")
        )
        canon = canonical_name(F.col("value"))
        parts.append(values.select(F.lit(column).alias("column_name"), "value", "_rows", canon.alias("canonical")))
    allv = parts[0].unionByName(parts[1])
    grouped = allv.groupBy("column_name", "canonical").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_list("value")).alias("spellings"),
        F.sum("_rows").alias("rows"),
    )
    return grouped.where(F.col("variants") >= 2).select("column_name", "canonical", "variants", "spellings", "rows")


def customer_tax_id_conflicts(tax: DataFrame) -> DataFrame:
    """Customers whose VAT lines carry two or more distinct tax codes."""
    lines = tax.where(F.col("customer").isNotNull())
    codes = lines.where(F.col("tax_id").isNotNull()).select("customer", "tax_id").distinct()
    code_lists = codes.groupBy("customer").agg(F.sort_array(F.collect_list("tax_id")).alias("tax_ids"))
    docs = lines.where(F.col("doc_no").isNotNull()).groupBy("customer", "doc_no").agg(
        F.max(F.col("tax_id").isNull()).alias("_untaxed")
    )
    doc_counts = docs.groupBy("customer").agg(
        F.count(F.lit(1)).alias("documents"), F.count(F.when(F.col("_untaxed"), 1)).alias("untaxed_documents")
    )
    conflicted = code_lists.where(F.size("tax_ids") >= 2)
    out = conflicted.join(doc_counts, "customer", "left")
    return out.select(
        "customer",
        F.size("tax_ids").cast("bigint").alias("tax_id_count"),
        "tax_ids",
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
        F.coalesce("untaxed_documents", F.lit(0)).cast("bigint").alias("untaxed_documents"),
    )


def vat_status_duplicate_keys(status: DataFrame) -> DataFrame:
    """(customer, doc_no) keys with several status rows, and whether the copies differ.

    Identical rows collapse first; a key whose rows are not all identical then
    has more than one distinct row.
    """
    distinct_rows = status.groupBy("customer", "doc_no", "clerk", "updated_at", "status").agg(
        F.count(F.lit(1)).alias("_n")
    )
    grouped = distinct_rows.groupBy("customer", "doc_no").agg(
        F.sum("_n").alias("rows"),
        F.count_distinct("status").alias("statuses"),
        (F.count(F.lit(1)) > 1).alias("disagree"),
        F.max("updated_at").alias("latest_updated_at"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "customer", "doc_no", "rows", "statuses", "disagree", "latest_updated_at"
    )


def vat_status_orphans(tax: DataFrame, status: DataFrame) -> DataFrame:
    """Status rows with no VAT line of the same customer and document (NULL keys never match)."""
    keys = tax.select("customer", "doc_no").distinct()
    cond = (status["customer"] == keys["customer"]) & (status["doc_no"] == keys["doc_no"])
    return status.join(keys, cond, "left_anti")


def sales_vat_reconciliation(tax: DataFrame, sales: DataFrame) -> DataFrame:
    """Per VAT document number: line count and total beside the sales ledger's."""
    vat = tax.where(F.col("doc_no").isNotNull()).groupBy("doc_no").agg(
        F.count(F.lit(1)).alias("vat_lines"), F.sum("amount").cast(MONEY_SUM).alias("vat_amount")
    )
    led = sales.where(F.col("doc_no").isNotNull()).groupBy("doc_no").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").cast(MONEY_SUM).alias("sales_amount")
    )
    out = vat.join(led, "doc_no", "left")
    zero = F.lit(0).cast(MONEY_SUM)
    diff = F.coalesce("sales_amount", zero) - F.coalesce("vat_amount", zero)
    n_sales = F.coalesce("_n", F.lit(0)).cast("bigint")
    return out.select(
        "doc_no",
        "vat_lines",
        n_sales.alias("sales_line_count"),
        "vat_amount",
        "sales_amount",
        diff.alias("difference"),
        ((F.col("vat_lines") == n_sales) & (diff == 0)).alias("matched"),
    )
