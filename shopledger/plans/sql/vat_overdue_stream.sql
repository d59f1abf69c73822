-- Wholesale documents whose VAT invoice wasn't issued within ten days, as of the start of 2025.
WITH d AS (
    SELECT customer, doc_no, MIN(doc_ts) AS doc_ts, MIN(doc_ts) + INTERVAL 10 DAY AS due_at
    FROM tax_lines WHERE doc_type = 'HDBB' AND customer IS NOT NULL AND doc_no IS NOT NULL AND doc_ts IS NOT NULL GROUP BY ALL
), i AS (SELECT customer, doc_no, MIN(saved_at) AS issued_at FROM vat_status_changes WHERE status = 'đã xuất' GROUP BY ALL)
SELECT d.*, i.issued_at FROM d LEFT JOIN i USING (customer, doc_no)
WHERE d.due_at < TIMESTAMP '2025-01-01' AND (i.issued_at IS NULL OR i.issued_at > d.due_at)
