"""The reports, as functions from input DataFrames (and parameters) to a report DataFrame.

* :mod:`~shopledger.plans.stock` — keyword search, paging, stock states, stock beside recent sales.
* :mod:`~shopledger.plans.sales` — net sales by employee, customer and product, whole-ledger
  variants, the drill-down hierarchy, rankings and page totals.
* :mod:`~shopledger.plans.vat` — VAT customer summaries, documents with current status, lines.
* :mod:`~shopledger.plans.status` — save commands, latest command per key, the status upsert.
* :mod:`~shopledger.plans.quality` — repeated rows, split documents, name variants, reconciliation.
* :mod:`~shopledger.plans.purchases` — repeat purchases, products bought together, returns beside their sale.
* :mod:`~shopledger.plans.cleaning` — the ledger with one spelling per name and repeated lines once.
* :mod:`~shopledger.plans.approx` — dashboards with sketches.
* :mod:`~shopledger.plans.entities` — customers linked through shared tax codes.
* :mod:`~shopledger.plans.forecast` — daily net sales forecast and its backtest.
* :mod:`~shopledger.plans.sql` — reference SQL the tests compare the reports with.
"""
