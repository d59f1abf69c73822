"""Small hand-made ledger tables with the edge cases the reports must keep.

All names, documents and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopledger.schemas import SALES_LINES, STOCK, TAX_LINES, VAT_REQUESTS, VAT_STATUS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(x):
    return None if x is None else Decimal(str(x))


STOCK_ROWS = [
    ("Bút bi", "cây", d(5000), d(120)),
    ("bút chì", "cây", d(3000), d(-4)),
    ("But xoa", "cây", d(9000), d(0)),
    ("Giấy A4", "ram", d(65000), None),
    ("Giấy B4", None, None, d(7)),
    (None, "cái", d(1000), d(1)),
]

SALES_ROWS = [
    ("B1", ts("2024-03-15 00:00:00"), "HDBB", "An", "Minh Long", "Bút bi", d(10), d(5000), d(50000)),
    ("B1", ts("2024-03-15 00:00:00"), "HDBB", "An", "Minh Long", "Vở kẻ", d(5), d(8000), d(40000)),
    ("L1", ts("2024-03-15 23:59:59"), "HDBL", "An", "Minh Long", "Bút bi", d(1), d(7000), d(7000)),
    ("T1", ts("2024-03-15 10:00:00"), "HHTL", "An", "Minh Long", "Bút bi", d(2), d(4500), d(9000)),
    ("X1", ts("2024-03-15 11:00:00"), "OTHER", "Chi", "Sao Mai", "Thước", d(3), d(3000), d(9000)),
    ("B2", ts("2024-03-13 00:00:00"), "HDBB", "Bình", "Sao Mai", "Vở kẻ", d(5), d(8000), d(40000)),
    ("B3", ts("2024-03-12 23:59:59"), "HDBB", "Bình", "O'Neil", "Bút bi", d(8), d(5000), d(40000)),
    ("B4", ts("2024-04-01 09:00:00"), "HDBB", "Bình", "Sao Mai", "Thước", d(1), d(3000), d(3000)),
    ("B5", ts("2023-03-15 09:00:00"), "HDBB", "An", "Minh Long", "Bút bi", d(1), d(5000), d(5000)),
    ("T2", ts("2024-03-15 12:00:00"), "HHTL", None, "Sao Mai", "Thước", d(1), d(3000), d(3000)),
    ("B6", ts("2024-03-15 13:00:00"), "HDBB", "Dung", "Sao Mai", "Thước", d(1), None, None),
]

TAX_ROWS = [
    (2, "B1", ts("2024-03-15 00:00:00"), "HDBB", "Minh Long", "0000000001", "Cty Minh Long", "Bút bi", d(10), "cây", d(5000), d(50000)),
    (1, "B1", ts("2024-03-15 00:00:00"), "HDBB", "Minh Long", "0000000001", "Cty Minh Long", "Vở kẻ", d(5), "quyển", d(8000), d(40000)),
    (3, "L2", ts("2024-03-14 00:00:00"), "HDBL", "Minh Long", "0000000001", "Cty Minh Long", "Bút bi", d(1), "cây", d(7000), d(7000)),
    (4, "T3", ts("2024-03-13 00:00:00"), "HHTL", "Minh Long", "0000000001", "Cty Minh Long", "Bút bi", d(2), "cây", d(6000), d(12000)),
    (5, "B7", ts("2024-03-15 10:00:00"), "HDBB", "Minh Long", "0000000001", "Cty Minh Long", "Thước", d(1), "cái", d(3000), d(3000)),
    (6, "B8", ts("2024-03-10 00:00:00"), "HDBB", None, "0000000002", "Cty Hoa Cau", "Thước", d(2), "cái", d(3000), d(6000)),
    (7, "B2", ts("2024-03-13 00:00:00"), "HDBB", "Sao Mai", None, "Cty Sao Mai", "Vở kẻ", d(5), "quyển", d(8000), d(40000)),
    (8, "B9", ts("2024-03-01 00:00:00"), "HDBB", "Sao Mai", "0000000003", "Cty Sao Mai", "Vở kẻ", d(1), "quyển", d(8000), d(8000)),
]

STATUS_ROWS = [
    ("nv01", "Minh Long", "B1", ts("2024-03-15 08:00:00"), "đã xuất"),
    ("ketoan", "Minh Long", "T3", ts("2024-03-14 08:00:00"), "đã hủy VAT"),
    ("ketoan", "Sao Mai", "L2", ts("2024-03-14 09:00:00"), "đã xuất"),
    ("ketoan", "Sao Mai", "B2", ts("2024-03-14 09:00:00"), "đã xuất"),
    ("ketoan", "Sao Mai", "B2", ts("2024-03-14 09:00:00"), "đã xuất"),
]


def item(doc, checked):
    return {"chung_tu": doc, "checked": checked}


REQUEST_ROWS = [
    (1, ts("2024-03-16 09:00:00"), "Minh Long", [item("B1", True), item("L2", True), item("L2", False), item("T3", False)]),
    (2, ts("2024-03-16 10:00:00"), "Minh Long", [item("T3", True), item("B7", None)]),
    (3, ts("2024-03-16 11:00:00"), "Sao Mai", []),
]


def frames(spark):
    return {
        "stock": spark.createDataFrame(STOCK_ROWS, STOCK),
        "sales_lines": spark.createDataFrame(SALES_ROWS, SALES_LINES),
        "tax_lines": spark.createDataFrame(TAX_ROWS, TAX_LINES),
        "vat_status": spark.createDataFrame(STATUS_ROWS, VAT_STATUS),
        "vat_requests": spark.createDataFrame(REQUEST_ROWS, VAT_REQUESTS),
    }
