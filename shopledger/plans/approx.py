"""Dashboard reports that trade exact distinct counts and quantiles for speed.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which stay small
for groups with few values, and quantiles the Greenwald-Khanna sketch
(``percentile_approx``). Both are ordinary aggregates with map-side partial
steps, so a dashboard over the whole ledger is one pass with no per-group
distinct shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.codes import is_return, is_sale, signed_amount
from shopledger.functions.periods import month_start
from shopledger.schemas import CODES, LedgerCodes, MONEY_SUM

# Sketches of 2**14 registers have a relative standard error of 0.8%, which keeps
# the estimate within 5% of the exact count with a wide margin.
SKETCH_LOG_SIZE = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def _approx_distinct(column: str, where: F.Column | None = None) -> F.Column:
    """Estimated number of distinct non-NULL values, over the rows of ``where`` if given.

    Values enter as 64-bit hashes, since the sketch itself skips empty text.
    """
    counted = F.col(column).isNotNull() if where is None else F.col(column).isNotNull() & where
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(counted, F.xxhash64(column)), SKETCH_LOG_SIZE))


def sales_by_employee_approx(sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Per (month, employee): lines, approximate sale / return documents, exact net amount."""
    return sales.groupBy(month_start("doc_ts").alias("month"), "employee").agg(
        F.count(F.lit(1)).alias("lines"),
        _approx_distinct("doc_no", is_sale(codes.sale)).alias("sale_docs"),
        _approx_distinct("doc_no", is_return(codes.ret)).alias("return_docs"),
        F.sum(signed_amount("amount", codes.sale, codes.ret)).cast(MONEY_SUM).alias("net_amount"),
    )


def daily_summaries(sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Per (day, employee): exact net amount, and sketches of customers and sale documents that add up over days."""

    def sketch(column: str, where: F.Column) -> F.Column:
        return F.hll_sketch_agg(F.when(F.col(column).isNotNull() & where, F.xxhash64(column)), SKETCH_LOG_SIZE)

    return sales.where("doc_ts IS NOT NULL").groupBy(F.to_date("doc_ts").alias("day"), "employee").agg(
        sketch("customer", F.lit(True)).alias("customers"),
        sketch("doc_no", is_sale(codes.sale)).alias("sale_docs"),
        F.sum(F.coalesce(signed_amount("amount", codes.sale, codes.ret), F.lit(0))).cast(MONEY_SUM).alias("net_amount"),
    )


def sales_by_month_range(summaries: DataFrame) -> DataFrame:
    """The report of every range of whole months, from :func:`daily_summaries` alone.

    For each first month, sketches and amounts are added up month by month, so a
    range costs one step more than the one before. The rows that meet here are one
    per employee and pair of months.
    """

    def added(window: Window | None = None) -> dict[str, F.Column]:
        sums = {name: F.hll_union_agg(name) for name in ("customers", "sale_docs")} | {"net_amount": F.sum("net_amount")}
        return {name: of.over(window) if window else of for name, of in sums.items()}

    months = summaries.groupBy(month_start("day").alias("month"), "employee").agg(*[c.alias(name) for name, c in added().items()])
    all_months = months.agg(F.array_sort(F.collect_set("month"))).scalar()
    ranges = months.select("employee").distinct().select("employee", F.explode(all_months).alias("from_month"))
    ranges = ranges.select("*", F.explode(all_months).alias("to_month")).where("from_month <= to_month")
    own = months.withColumnRenamed("employee", "_employee")
    filled = ranges.join(own, F.col("employee").eqNullSafe(F.col("_employee")) & (F.col("to_month") == F.col("month")), "left")
    so_far = Window.partitionBy("from_month", "employee").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    summed = filled.select("from_month", "to_month", "employee", *[c.alias(name) for name, c in added(so_far).items()])
    # Without an amount, the employee has no lines in the range.
    return summed.where("net_amount IS NOT NULL").select(
        "from_month",
        "to_month",
        "employee",
        F.hll_sketch_estimate("customers").alias("customers"),
        F.hll_sketch_estimate("sale_docs").alias("sale_docs"),
        F.col("net_amount").cast(MONEY_SUM).alias("net_amount"),
    )


def customer_count_approx(sales: DataFrame) -> DataFrame:
    """Per (month, employee): lines and the approximate number of distinct customers."""
    return sales.groupBy(month_start("doc_ts").alias("month"), "employee").agg(
        F.count(F.lit(1)).alias("lines"), _approx_distinct("customer").alias("customers")
    )


def document_amount_quantiles(tax: DataFrame) -> DataFrame:
    """Per month of a document's first line: document count and approximate p50, p90, p99 of totals."""
    docs = tax.where(F.col("doc_no").isNotNull()).groupBy("doc_no").agg(
        F.min("doc_ts").alias("_first"), F.sum(F.coalesce("amount", F.lit(0))).alias("_total")
    )
    q = F.percentile_approx(F.col("_total").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_month = docs.groupBy(month_start("_first").alias("month")).agg(
        F.count(F.lit(1)).alias("documents"), q.alias("_q")
    )
    return per_month.select(
        "month",
        "documents",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def top_products_approx(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products making up at least ``share`` of the non-NULL-product lines, with line counts.

    A frequent-items sketch (``DataFrame.stat.freqItems``, the Karp-Schenker-
    Papadimitriou algorithm, merged in a tree without a shuffle) returns a
    superset of the products above 90 % of ``share`` — at most
    ``1 / (0.9 * share)`` candidates, a proven bound. Only those candidates are
    then counted exactly, so the reported counts carry no error and no pass
    shuffles one row per product.
    """
    lines = sales.where(F.col("product").isNotNull()).select("product")
    support = share * 0.9
    candidates = lines.stat.freqItems(["product"], support).first()[0] or []
    total = lines.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = lines.where(F.col("product").isin(candidates)).groupBy("product").agg(
        F.count(F.lit(1)).alias("est_lines")
    )
    return counts.where(F.col("est_lines") >= F.lit(total * share))
