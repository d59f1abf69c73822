"""Reusable DataFrame operators: document-grain measures, numbering, ranking and
paging, the latest row per key, and the latest earlier row."""

from shopledger.operators.as_of import match_latest
from shopledger.operators.latest import latest_by
from shopledger.operators.measures import doc_partials, finish_measures, roll_up_docs, sales_measures
from shopledger.operators.paging import (
    assign_pages,
    net_order,
    number_rows,
    number_within,
    page_rows,
    page_totals,
    rank_within,
    with_page_flags,
)

__all__ = [
    "assign_pages",
    "doc_partials",
    "finish_measures",
    "latest_by",
    "match_latest",
    "net_order",
    "number_rows",
    "number_within",
    "page_rows",
    "page_totals",
    "rank_within",
    "roll_up_docs",
    "sales_measures",
    "with_page_flags",
]
