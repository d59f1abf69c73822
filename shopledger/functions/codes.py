"""Classification of ledger lines by document type and of VAT save commands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.schemas import CODES


def _codes_match(codes: tuple[str, ...]) -> Column:
    # Exact text comparison: NULL, lower-case or padded codes never match.
    return F.coalesce(F.col("doc_type").isin(*codes), F.lit(False))


def is_sale(codes: tuple[str, ...] = CODES.sale) -> Column:
    return _codes_match(codes)


def is_return(codes: tuple[str, ...] = CODES.ret) -> Column:
    return _codes_match(codes)


def signed_amount(
    amount: str = "amount",
    sale_codes: tuple[str, ...] = CODES.sale,
    return_codes: tuple[str, ...] = CODES.ret,
) -> Column:
    """``+amount`` for a sale, ``-amount`` for a return, ``0`` for any other line.

    A NULL amount on a sale or return stays NULL, so a sum over only such lines
    is NULL while any other line makes it 0.
    """
    a = F.col(amount)
    return (
        F.when(is_sale(sale_codes), a)
        .when(is_return(return_codes), -a)
        .otherwise(F.lit(0))
    )


def status_label(checked: str | Column = "checked") -> Column:
    """Issued when the tick is true; cancelled when false or missing."""
    c = F.col(checked) if isinstance(checked, str) else checked
    return F.when(c, F.lit(CODES.issued)).otherwise(F.lit(CODES.cancelled))
