-- The VAT customer summary numbered in report order and cut into pages of ten.
WITH s AS (
    SELECT customer, tax_id, invoice_name, COUNT(DISTINCT CASE WHEN doc_type = 'HDBB' THEN doc_no END) AS sale_docs,
    COUNT(DISTINCT CASE WHEN doc_type = 'HHTL' THEN doc_no END) AS return_docs,
    SUM(CASE WHEN doc_type = 'HDBB' THEN amount WHEN doc_type = 'HHTL' THEN -amount ELSE 0 END) AS net_amount
    FROM tax_lines WHERE doc_ts >= TIMESTAMP '2024-04-01 00:00:00' AND doc_ts <= TIMESTAMP '2024-06-30 00:00:00' GROUP BY customer, tax_id, invoice_name
), n AS (
    SELECT *, row_number() OVER (ORDER BY net_amount DESC NULLS LAST, customer ASC NULLS FIRST,
        tax_id ASC NULLS FIRST, invoice_name ASC NULLS FIRST) AS row_num,
        COUNT(*) OVER () AS total
    FROM s
)
SELECT customer, tax_id, invoice_name, sale_docs, return_docs, net_amount, row_num,
    (row_num - 1) // 10 + 1 AS page, CAST(ceil(total / 10.0) AS BIGINT) AS page_count,
    (row_num - 1) // 10 + 1 > 1 AS has_prev, (row_num - 1) // 10 + 1 < ceil(total / 10.0) AS has_next
FROM n
