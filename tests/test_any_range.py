"""Sales of any range of months from daily summaries, against exact counts over the ledger."""

import math

from shopledger import jobs

from .conftest import duck_for

EXACT = """
WITH l AS (SELECT *, CAST(date_trunc('month', doc_ts) AS DATE) AS month FROM sales_lines WHERE doc_ts IS NOT NULL),
m AS (SELECT DISTINCT month FROM l)
SELECT f.month, t.month, l.employee, COUNT(DISTINCT l.customer), COUNT(DISTINCT l.doc_no) FILTER (l.doc_type IN ('HDBB', 'HDBL')),
    SUM(CASE WHEN l.doc_type IN ('HDBB', 'HDBL') THEN COALESCE(l.amount, 0) WHEN l.doc_type = 'HHTL' THEN -COALESCE(l.amount, 0) ELSE 0 END)
FROM m f JOIN m t ON f.month <= t.month JOIN l ON l.month BETWEEN f.month AND t.month GROUP BY ALL
"""


def test_ranges_are_near_the_exact_counts(spark, sf01, odd):
    for tables_dir in (sf01, odd):
        exact = {tuple(r[:3]): r[3:] for r in duck_for(tables_dir).execute(EXACT).fetchall()}
        found = jobs.sales_any_range_approx(spark, tables_dir).collect()
        assert len(found) == len(exact)
        for r in found:
            customers, docs, amount = exact[r.from_month, r.to_month, r.employee]
            assert r.net_amount == amount
            for estimate, count in ((r.customers, customers), (r.sale_docs, docs)):
                assert abs(estimate - count) <= math.ceil(0.05 * count)
