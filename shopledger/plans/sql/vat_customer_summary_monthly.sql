-- Monthly VAT customer summary over the whole ledger.
SELECT CAST(date_trunc('month', doc_ts) AS DATE) AS month, customer, tax_id, invoice_name, COUNT(DISTINCT CASE WHEN doc_type = 'HDBB' THEN doc_no END) AS sale_docs,
    COUNT(DISTINCT CASE WHEN doc_type = 'HHTL' THEN doc_no END) AS return_docs,
    SUM(CASE WHEN doc_type = 'HDBB' THEN amount WHEN doc_type = 'HHTL' THEN -amount ELSE 0 END) AS net_amount
FROM tax_lines GROUP BY 1, 2, 3, 4
