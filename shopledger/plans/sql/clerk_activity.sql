-- Rows, documents and statuses held per clerk, and the last update.
SELECT clerk, COUNT(*) AS rows,
    COUNT(DISTINCT (customer, doc_no)) AS documents,
    COUNT(*) FILTER (WHERE status = 'đã xuất') AS issued,
    COUNT(*) FILTER (WHERE status = 'đã hủy VAT') AS cancelled,
    COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('đã xuất', 'đã hủy VAT')) AS other,
    MAX(updated_at) AS last_update
FROM vat_status GROUP BY clerk
