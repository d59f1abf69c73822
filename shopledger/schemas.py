"""Declared schemas of the ledger relations and the code values the reports use.

Every relation is read with one of these schemas instead of inferring types from
the files, so a file with a drifted column type fails fast instead of silently
changing the arithmetic of a report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
MONEY_SUM = T.DecimalType(29, 4)
PRICE_AVG = T.DecimalType(23, 8)

STOCK = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("wholesale_price", MONEY),
        T.StructField("qty_on_hand", MONEY),
    ]
)

SALES_LINES = T.StructType(
    [
        T.StructField("doc_no", T.StringType()),
        T.StructField("doc_ts", T.TimestampNTZType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("employee", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("quantity", MONEY),
        T.StructField("unit_price", MONEY),
        T.StructField("amount", MONEY),
    ]
)

TAX_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("doc_no", T.StringType()),
        T.StructField("doc_ts", T.TimestampNTZType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("tax_id", T.StringType()),
        T.StructField("invoice_name", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("quantity", MONEY),
        T.StructField("unit", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("amount", MONEY),
    ]
)

VAT_STATUS = T.StructType(
    [
        T.StructField("clerk", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("doc_no", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

REQUEST_ITEM = T.StructType(
    [
        T.StructField("chung_tu", T.StringType()),
        T.StructField("checked", T.BooleanType()),
    ]
)

VAT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("khachhang", T.StringType()),
        T.StructField("data", T.ArrayType(REQUEST_ITEM)),
    ]
)

VAT_STATUS_CHANGES = T.StructType(
    [
        T.StructField("save_id", T.LongType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("clerk", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("doc_no", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

TABLES = {
    "stock": STOCK,
    "sales_lines": SALES_LINES,
    "tax_lines": TAX_LINES,
    "vat_status": VAT_STATUS,
    "vat_requests": VAT_REQUESTS,
    "vat_status_changes": VAT_STATUS_CHANGES,
}


@dataclass(frozen=True)
class LedgerCodes:
    """Document type codes and VAT status literals of a ledger.

    The defaults are the shop's codes: ``HDBB`` wholesale sale, ``HDBL`` retail
    sale, ``HHTL`` returned goods. The sales reports count both sale codes, the
    VAT reports count only wholesale. Codes compare exactly as stored, so a
    lower-case or space-padded code is neither a sale nor a return.
    """

    sale: tuple[str, ...] = ("HDBB", "HDBL")
    vat_sale: tuple[str, ...] = ("HDBB",)
    ret: tuple[str, ...] = ("HHTL",)
    issued: str = "đã xuất"
    cancelled: str = "đã hủy VAT"
    default_clerk: str = "ketoan"


CODES = LedgerCodes()
