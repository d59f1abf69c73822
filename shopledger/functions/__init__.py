"""Column expressions shared by the reports: periods, codes, text and display."""

from shopledger.functions.codes import (
    is_return,
    is_sale,
    signed_amount,
    status_label,
)
from shopledger.functions.display import (
    blank_if_zero,
    display_name,
    format_date,
    format_number_vi,
    is_issued,
    stock_state,
    text_or_blank,
)
from shopledger.functions.periods import (
    default_date_range,
    in_date_range,
    in_period,
    month_start,
    restrict_to_days,
    restrict_to_period,
    restrict_to_range,
)

__all__ = [
    "blank_if_zero",
    "default_date_range",
    "display_name",
    "format_date",
    "format_number_vi",
    "in_date_range",
    "in_period",
    "is_issued",
    "is_return",
    "is_sale",
    "month_start",
    "restrict_to_days",
    "restrict_to_period",
    "restrict_to_range",
    "signed_amount",
    "status_label",
    "stock_state",
    "text_or_blank",
]
