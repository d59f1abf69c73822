-- The walk-in customer's VAT documents for 2023 and 2024 with current status.
SELECT d.customer, d.doc_no, d.doc_ts, d.amount, c.status, c.updated_at
FROM (
    SELECT customer, doc_no, doc_ts, SUM(amount) AS amount
    FROM tax_lines WHERE customer = 'Khách lẻ' AND doc_ts >= TIMESTAMP '2023-01-01 00:00:00' AND doc_ts <= TIMESTAMP '2024-12-31 00:00:00'
    GROUP BY customer, doc_no, doc_ts
) d
LEFT JOIN (SELECT clerk, customer, doc_no, updated_at, status FROM (
        SELECT *, row_number() OVER (PARTITION BY customer, doc_no ORDER BY updated_at DESC, status DESC, clerk DESC) AS rn
        FROM vat_status) s WHERE rn = 1) c ON c.customer = d.customer AND c.doc_no = d.doc_no
ORDER BY d.doc_ts DESC, d.doc_no ASC NULLS FIRST
