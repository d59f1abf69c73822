"""The customer table that the ledger lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.codes import is_sale
from shopledger.functions.text import clean_name
from shopledger.schemas import CODES, LedgerCodes


def customer_master(sales: DataFrame, tax: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """One record per customer of either table: name, spellings, tax code, invoice name and purchase dates.

    Spellings that differ in case, outer white space or accent encoding are one
    customer. Name, tax code and invoice name are those on most lines, the least by
    code points if several are on as many; empty ones count only if there is no other.

    Both tables are counted per stored value first, so that a customer with a large
    part of all lines is spread over the tasks and names are normalised once each.
    """
    lines = F.count(F.lit(1)).alias("lines")
    sold_at = F.when(is_sale(codes.sale), F.col("doc_ts"))
    in_sales = sales.groupBy("customer").agg(lines, F.min(sold_at).alias("first_sale"), F.max(sold_at).alias("last_sale"))
    in_tax = tax.groupBy("customer", "tax_id", "invoice_name").agg(lines)
    counted = in_sales.unionByName(in_tax, allowMissingColumns=True).where("customer IS NOT NULL")
    names = sales.select("customer").union(tax.select("customer")).where("customer IS NOT NULL").distinct()
    names = names.select("customer", clean_name(F.col("customer")).alias("name")).where("name <> ''")

    # One row per customer, kind of value and value; then one per customer.
    kinds = {"name": "name", "spelling": "customer", "tax_id": "tax_id", "invoice_name": "invoice_name"}
    values = F.explode(F.create_map(*[part for kind, column in kinds.items() for part in (F.lit(kind), F.col(column))]))
    rows = counted.join(names, "customer").select(
        F.lower("name").alias("customer_key"), values.alias("kind", "value"), "lines", "first_sale", "last_sale"
    )
    rows = rows.where("value <> ''").groupBy("customer_key", "kind", "value").agg(
        F.sum("lines").alias("lines"), F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale")
    )

    def on_most_lines(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(-F.col("lines"), "value"))).getField("value").alias(kind)

    return rows.groupBy("customer_key").agg(
        on_most_lines("name"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "spelling", F.col("value")))).alias("spellings"),
        on_most_lines("tax_id"),
        on_most_lines("invoice_name"),
        F.count_if(F.col("kind") == "tax_id").alias("tax_id_count"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )
