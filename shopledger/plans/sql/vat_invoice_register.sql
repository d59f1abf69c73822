-- VAT invoices issued and cancelled, by the month it happened in.
WITH saves AS (
    SELECT DISTINCT * FROM vat_status_changes WHERE customer IS NOT NULL AND doc_no IS NOT NULL
), stepped AS (
    SELECT *, status = 'đã xuất' AS issued,
        coalesce(lag(status = 'đã xuất') OVER (PARTITION BY customer, doc_no ORDER BY saved_at, save_id), false) AS was_issued
    FROM saves
), documents AS (
    SELECT customer, doc_no, SUM(coalesce(amount, 0)) AS amount, MIN(line_id) AS first_line FROM tax_lines GROUP BY 1, 2
)
SELECT s.save_id, CAST(date_trunc('month', s.saved_at) AS DATE) AS month, s.saved_at AS posted_at,
    CASE WHEN s.issued THEN 'issued' ELSE 'cancelled' END AS entry, s.customer, s.doc_no, l.tax_id, l.invoice_name,
    CASE WHEN s.issued THEN d.amount ELSE -d.amount END AS amount
FROM stepped s JOIN documents d USING (customer, doc_no) JOIN tax_lines l ON l.line_id = d.first_line
WHERE s.issued <> s.was_issued
