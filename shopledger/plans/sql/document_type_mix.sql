-- Lines, documents and money per stored document type code, and its kind.
SELECT doc_type,
    CASE WHEN doc_type IN ('HDBB', 'HDBL') THEN 'sale' WHEN doc_type = 'HHTL' THEN 'return' ELSE 'other' END AS kind,
    COUNT(*) AS lines, COUNT(DISTINCT doc_no) AS documents, SUM(amount) AS amount_total
FROM sales_lines GROUP BY doc_type
