"""Stock reports: keyword search with paging, display text, state counts and
stock joined to recent sales.

Sales are aggregated per product before they meet the stock list, so the join
is between two relations of catalogue size whatever the size of the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.codes import is_return, is_sale
from shopledger.functions.display import format_number_vi, stock_state, text_or_blank
from shopledger.functions.periods import _as_date, restrict_to_days
from shopledger.functions.text import contains_keyword, contains_keyword_classes, nfc, without_accents
from shopledger.operators.paging import assign_pages, number_rows, page_rows, with_page_flags
from shopledger.schemas import CODES, LedgerCodes, MONEY_SUM

STOCK_COLUMNS = ["product", "unit", "wholesale_price", "qty_on_hand"]


def stock_order(collation: str | None = None):
    """Alphabetical order by product, then the other columns, NULL first.

    ``collation`` (for example ``"UNICODE_CI"``) sorts product names under that
    collation instead of by code points.
    """
    product = F.collate(F.col("product"), collation) if collation else F.col("product")
    return [product.asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in STOCK_COLUMNS[1:]]


def stock_search(
    stock: DataFrame,
    keyword: str = "",
    page: int | None = 1,
    page_size: int = 10,
    bracket_classes: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """One page of products whose name contains ``keyword`` (case ignored, accents not).

    ``%`` and ``_`` are wildcards; with ``bracket_classes`` a ``[a-c]`` in the
    keyword is a character class too. The page is a top-k over the matches,
    never a sort of the whole list.
    """
    match = contains_keyword_classes if bracket_classes else contains_keyword
    matches = stock.where(match("product", keyword)).select(*STOCK_COLUMNS)
    return page_rows(matches, stock_order(collation), page, page_size, number_as=None)


def stock_search_normalized(
    stock: DataFrame, keyword: str = "", page: int | None = 1, page_size: int = 10
) -> DataFrame:
    """:func:`stock_search`, but composed and decomposed accents match.

    Names and keyword are compared in Unicode NFC, so a product stored with
    decomposed accents is found by a keyword typed with composed ones. The
    Python normaliser runs over the stock list (a catalogue), not the ledger.
    """
    import unicodedata

    key = unicodedata.normalize("NFC", keyword)
    matches = stock.where(contains_keyword(nfc(F.col("product")), key)).select(*STOCK_COLUMNS)
    return page_rows(matches, stock_order(), page, page_size, number_as=None)


def stock_search_ranked(stock: DataFrame, keyword: str = "", page_size: int = 10) -> DataFrame:
    """Every match numbered alphabetically, with its page and previous/next flags."""
    matches = stock.where(contains_keyword("product", keyword)).select(*STOCK_COLUMNS)
    numbered = number_rows(matches, stock_order(), "row_num", total_as="_n")
    paged = with_page_flags(assign_pages(numbered, page_size), page_size, total_col="_n")
    return paged.select("row_num", *STOCK_COLUMNS, "page", "page_count", "has_prev", "has_next")


def stock_search_fuzzy(stock: DataFrame, keyword: str, least: float = 0.6) -> DataFrame:
    """Products that resemble a keyword typed without accents or with typing errors, best match first.

    ``score`` is the share of the keyword's distinct runs of three characters that
    occur in the product's name, both lower-cased and without accents; a keyword of
    fewer characters has to occur whole. Products below ``least`` are left out.
    """
    wanted = without_accents(F.lit(keyword))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length("_wanted") - 2, F.lit(1)))
    triples = F.array_distinct(F.transform(starts, lambda at: F.substring(F.col("_wanted"), at, 3)))
    asked = stock.where("product IS NOT NULL").select(*STOCK_COLUMNS, without_accents(F.col("product")).alias("_plain"), wanted.alias("_wanted"))
    asked = asked.withColumn("_triples", triples)
    found = F.size(F.filter("_triples", lambda triple: F.contains(F.col("_plain"), triple)))
    matches = asked.select(*STOCK_COLUMNS, (found / F.size("_triples")).alias("score")).where(F.col("score") >= least)
    numbered = number_rows(matches, [F.col("score").desc(), *stock_order()], "row_num")
    return numbered.select("row_num", *STOCK_COLUMNS, "score")


def stock_presented(stock: DataFrame) -> DataFrame:
    return stock.select(
        text_or_blank("product").alias("product_text"),
        text_or_blank("unit").alias("unit_text"),
        format_number_vi("wholesale_price").alias("price_text"),
        format_number_vi("qty_on_hand").alias("qty_text"),
        stock_state("qty_on_hand").alias("stock_state"),
    )


def stock_state_counts(stock: DataFrame) -> DataFrame:
    return stock.groupBy(stock_state("qty_on_hand").alias("stock_state")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product").alias("products"),
        F.sum(F.coalesce("qty_on_hand", F.lit(0))).cast(MONEY_SUM).alias("qty_total"),
    )


def stock_unsold_products(stock: DataFrame, sales: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Stock rows whose product never appears, as stored, on a sale line."""
    sold = sales.where(is_sale(codes.sale) & F.col("product").isNotNull()).select("product").distinct()
    return stock.join(sold, "product", "left_anti").select(*STOCK_COLUMNS)


def stock_reorder_candidates(
    stock: DataFrame, sales: DataFrame, as_of, days: int = 30, codes: LedgerCodes = CODES
) -> DataFrame:
    """Stock rows whose quantity on hand is below the quantity sold, net of
    returns, in the ``days`` days ending on ``as_of``; largest shortfall first.

    A NULL quantity on hand counts as 0; products without recent net sales are
    left out.
    """
    recent = stock_with_recent_sales(stock, sales, as_of, days, codes)
    net_sold = (F.col("sold_30d") - F.col("returned_30d")).alias("net_sold")
    on_hand = F.coalesce(F.col("qty_on_hand"), F.lit(0)).cast("decimal(19,4)")
    out = recent.select("product", "unit", "qty_on_hand", net_sold, on_hand.alias("_on_hand"))
    out = out.where(F.col("net_sold") > F.col("_on_hand")).withColumn(
        "shortfall", F.col("net_sold") - F.col("_on_hand")
    )
    return out.select("product", "unit", "qty_on_hand", "net_sold", "shortfall").orderBy(
        F.col("shortfall").desc(), F.col("product").asc_nulls_first(), F.col("unit").asc_nulls_first()
    )


def stock_with_recent_sales(
    stock: DataFrame, sales: DataFrame, as_of, days: int = 30, codes: LedgerCodes = CODES
) -> DataFrame:
    """Each stock row with its product's quantity sold and returned in the ``days`` days ending on ``as_of``."""
    last = _as_date(as_of)
    first = last - dt.timedelta(days=days - 1)
    recent = restrict_to_days(sales, first, last).where(F.col("product").isNotNull())
    per_product = recent.groupBy("product").agg(
        F.sum(F.when(is_sale(codes.sale), F.col("quantity"))).alias("_sold"),
        F.sum(F.when(is_return(codes.ret), F.col("quantity"))).alias("_ret"),
    )
    zero = F.lit(0).cast(MONEY_SUM)
    return stock.join(per_product, "product", "left").select(
        "product",
        "unit",
        "qty_on_hand",
        F.coalesce(F.col("_sold").cast(MONEY_SUM), zero).alias("sold_30d"),
        F.coalesce(F.col("_ret").cast(MONEY_SUM), zero).alias("returned_30d"),
    )
