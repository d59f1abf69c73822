-- Header from the first line, line count and total of every VAT document.
SELECT doc_no, arg_min_null(customer, line_id) AS customer, arg_min_null(doc_ts, line_id) AS doc_ts,
    COUNT(*) AS lines, SUM(COALESCE(amount, 0)) AS total_amount
FROM tax_lines WHERE doc_no IS NOT NULL GROUP BY doc_no
