"""The VAT register: every invoice issued or cancelled, in the month it happened, with its amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.schemas import CODES, MONEY_SUM, LedgerCodes

DOCUMENT = ["customer", "doc_no"]


def issue_changes(changes: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """The saves after which a document is issued and wasn't before, or the other way round.

    Saves of one document are ordered by time, then ``save_id``; repeated deliveries
    count once, and saves that name no document are left out. A document starts out
    as not issued, so cancelling it first changes nothing.
    """
    saves = changes.dropna(subset=DOCUMENT).dropDuplicates(["save_id"])
    in_order = Window.partitionBy(*DOCUMENT).orderBy("saved_at", "save_id")
    marked = saves.withColumn("issued", F.col("status").eqNullSafe(codes.issued))
    return marked.withColumn("was_issued", F.lag("issued", 1, False).over(in_order)).where("issued <> was_issued")


def vat_invoice_register(changes: DataFrame, tax: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """One entry per invoice issued (its amount) or cancelled (the amount negated).

    The amount is the sum of all the document's lines, NULL as 0, so the entries of a
    document add up to its amount while it is issued and to 0 otherwise. Tax code and
    invoice name are those of its first line. ``quarantined`` marks entries whose
    document has no lines; their amount is NULL.
    """
    documents = tax.dropna(subset=DOCUMENT).groupBy(*DOCUMENT).agg(
        F.min_by(F.struct("tax_id", "invoice_name"), "line_id").alias("payer"),
        F.sum(F.coalesce("amount", F.lit(0))).cast(MONEY_SUM).alias("total"),
    )
    return issue_changes(changes, codes).join(documents, DOCUMENT, "left").select(
        "save_id",
        F.trunc("saved_at", "month").alias("month"),
        F.col("saved_at").alias("posted_at"),
        F.when(F.col("issued"), "issued").otherwise("cancelled").alias("entry"),
        "customer",
        "doc_no",
        "payer.tax_id",
        "payer.invoice_name",
        F.when(F.col("issued"), F.col("total")).otherwise(-F.col("total")).cast(MONEY_SUM).alias("amount"),
        F.col("total").isNull().alias("quarantined"),
    )
