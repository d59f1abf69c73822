-- Per month of first line: wholesale documents issued, cancelled, without status or other.
SELECT CAST(date_trunc('month', d.doc_ts) AS DATE) AS month,
    COUNT(*) AS documents,
    COUNT(*) FILTER (WHERE c.status = 'đã xuất') AS issued,
    COUNT(*) FILTER (WHERE c.status = 'đã hủy VAT') AS cancelled,
    COUNT(*) FILTER (WHERE c.status IS NULL) AS no_status,
    COUNT(*) FILTER (WHERE c.status NOT IN ('đã xuất', 'đã hủy VAT')) AS other,
    COALESCE(SUM(d.amount) FILTER (WHERE c.status IS DISTINCT FROM 'đã xuất'), 0) AS pending_amount
FROM (SELECT customer, doc_no, MIN(doc_ts) AS doc_ts, SUM(amount) AS amount
        FROM tax_lines WHERE doc_type = 'HDBB' AND customer IS NOT NULL GROUP BY customer, doc_no) d
LEFT JOIN (SELECT clerk, customer, doc_no, updated_at, status FROM (
        SELECT *, row_number() OVER (PARTITION BY customer, doc_no ORDER BY updated_at DESC, status DESC, clerk DESC) AS rn
        FROM vat_status) s WHERE rn = 1) c ON c.customer = d.customer AND c.doc_no = d.doc_no
GROUP BY 1
