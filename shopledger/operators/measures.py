"""Sale and return measures computed in two steps: per document, then per group.

A report row counts distinct sale documents, distinct return documents and the
net amount. Written as two ``count(DISTINCT ...)`` plus a sum, Spark expands
every line three times before shuffling. Here lines are first combined per
(group keys, doc_no) — a map-side partial aggregate shuffled on the document
key, which spreads even a hot employee or the walk-in customer over all tasks —
and the much smaller per-document rows are then combined per group. The same
per-document rows can be rolled up to coarser groups (a drill-down hierarchy)
without going back to the lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.codes import is_return, is_sale, signed_amount
from shopledger.schemas import CODES, MONEY_SUM, PRICE_AVG


def doc_partials(
    lines: DataFrame,
    keys: Sequence[str],
    sale_codes: tuple[str, ...] = CODES.sale,
    return_codes: tuple[str, ...] = CODES.ret,
    quantities: bool = False,
    prices: bool = False,
) -> DataFrame:
    """One row per (keys, doc_no): the document's flags and sums within the group.

    ``_net`` is NULL only when every line of the document is a sale or return
    with a NULL amount, so summing partials keeps the NULL rule of the report.
    """
    sale = is_sale(sale_codes)
    ret = is_return(return_codes)
    aggs = [
        F.max(sale).alias("_sale"),
        F.max(ret).alias("_ret"),
        F.sum(signed_amount("amount", sale_codes, return_codes)).alias("_net"),
    ]
    if quantities:
        aggs += [
            F.sum(F.when(sale, F.col("quantity")).otherwise(F.lit(0))).alias("_qs"),
            F.sum(F.when(ret, F.col("quantity")).otherwise(F.lit(0))).alias("_qr"),
        ]
    if prices:
        aggs += [F.sum("unit_price").alias("_ps"), F.count("unit_price").alias("_pc")]
    return lines.groupBy(*keys, "doc_no").agg(*aggs)


def roll_up_docs(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-combine per-document partials to a coarser (keys, doc_no) grain."""
    cols = set(partials.columns)
    aggs = [F.max("_sale").alias("_sale"), F.max("_ret").alias("_ret"), F.sum("_net").alias("_net")]
    if "_qs" in cols:
        aggs += [F.sum("_qs").alias("_qs"), F.sum("_qr").alias("_qr")]
    if "_ps" in cols:
        aggs += [F.sum("_ps").alias("_ps"), F.sum("_pc").alias("_pc")]
    return partials.groupBy(*keys, "doc_no").agg(*aggs)


def rounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up to 8 places, once; NULL when ``count`` is 0.

    A decimal division is itself rounded, and rounding its result again can turn
    a value just below a half upwards. Here the remainder in units of the eighth
    place decides, and the division that is left is exact.
    """
    units = (total * F.lit(Decimal(10**8))).cast("decimal(38,0)")
    count = F.when(count > 0, count.cast("decimal(19,0)"))
    rest = units % count
    whole = ((units - rest) / count).cast("decimal(23,0)")
    up = F.when(F.abs(rest) * 2 >= count, F.signum(rest).cast("decimal(1,0)")).otherwise(F.lit(Decimal(0)))
    return ((whole + up).cast("decimal(23,0)") * F.lit(Decimal("0.00000001"))).cast(PRICE_AVG)


def finish_measures(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine per-document partials into report measures per group.

    Distinct documents are counted once per group because each partial row is
    one document; NULL document numbers are not counted.
    """
    cols = set(partials.columns)
    has_doc = F.col("doc_no").isNotNull()
    aggs = [
        F.count(F.when(F.col("_sale") & has_doc, F.lit(1))).alias("sale_docs"),
        F.count(F.when(F.col("_ret") & has_doc, F.lit(1))).alias("return_docs"),
        F.sum("_net").cast(MONEY_SUM).alias("net_amount"),
    ]
    if "_qs" in cols:
        aggs += [
            F.sum("_qs").cast(MONEY_SUM).alias("qty_sold"),
            F.sum("_qr").cast(MONEY_SUM).alias("qty_returned"),
        ]
    if "_ps" in cols:
        aggs += [rounded_mean(F.sum("_ps").cast(MONEY_SUM), F.sum("_pc")).alias("avg_unit_price")]
    return partials.groupBy(*keys).agg(*aggs)


def sales_measures(
    lines: DataFrame,
    keys: Sequence[str],
    sale_codes: tuple[str, ...] = CODES.sale,
    return_codes: tuple[str, ...] = CODES.ret,
    quantities: bool = False,
    prices: bool = False,
) -> DataFrame:
    """Per group of ``keys`` (column names): ``sale_docs``, ``return_docs``,
    ``net_amount`` and optionally ``qty_sold``, ``qty_returned``,
    ``avg_unit_price``.

    No filter on document type is applied: a group holding only other codes
    appears with zero counts and a zero amount.
    """
    partials = doc_partials(lines, keys, sale_codes, return_codes, quantities, prices)
    return finish_measures(partials, keys)
