"""Structured Streaming jobs that keep reports and the VAT status snapshot current."""

from shopledger.streaming.reports import maintain_grouped_report
from shopledger.streaming.vat_status import maintain_vat_status

__all__ = ["maintain_grouped_report", "maintain_vat_status"]
