"""shopledger: ledger reports of a book and stationery shop as Spark jobs.

Stock search, sales net of returns with drill-down from employee to customer to
product, VAT summaries by customer and document, and batch or streaming upkeep
of VAT invoice status, written as DataFrame functions over whole tables.
"""

__version__ = "0.1.0"
