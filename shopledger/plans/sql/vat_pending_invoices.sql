-- Wholesale documents whose current VAT status is not 'issued'.
SELECT d.customer, d.doc_no, d.doc_ts, d.amount, c.status
FROM (SELECT customer, doc_no, MIN(doc_ts) AS doc_ts, SUM(amount) AS amount
        FROM tax_lines WHERE doc_type = 'HDBB' AND customer IS NOT NULL GROUP BY customer, doc_no) d
LEFT JOIN (SELECT clerk, customer, doc_no, updated_at, status FROM (
        SELECT *, row_number() OVER (PARTITION BY customer, doc_no ORDER BY updated_at DESC, status DESC, clerk DESC) AS rn
        FROM vat_status) s WHERE rn = 1) c ON c.customer = d.customer AND c.doc_no = d.doc_no
WHERE c.status IS DISTINCT FROM 'đã xuất'
