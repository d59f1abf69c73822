-- JSON export of the VAT customer summary for 2024-04-01 to 2024-06-30 (upper bound at midnight).
SELECT customer, tax_id, invoice_name, COUNT(DISTINCT CASE WHEN doc_type = 'HDBB' THEN doc_no END) AS sale_docs,
    COUNT(DISTINCT CASE WHEN doc_type = 'HHTL' THEN doc_no END) AS return_docs,
    SUM(CASE WHEN doc_type = 'HDBB' THEN amount WHEN doc_type = 'HHTL' THEN -amount ELSE 0 END) AS net_amount
FROM tax_lines WHERE doc_ts >= TIMESTAMP '2024-04-01 00:00:00' AND doc_ts <= TIMESTAMP '2024-06-30 00:00:00'
GROUP BY customer, tax_id, invoice_name
ORDER BY net_amount DESC NULLS LAST, customer ASC NULLS FIRST, tax_id ASC NULLS FIRST, invoice_name ASC NULLS FIRST
