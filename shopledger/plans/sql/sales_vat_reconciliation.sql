-- Per VAT document: line count and total beside the sales ledger's.
SELECT v.doc_no, v.vat_lines, COALESCE(s.n, 0) AS sales_line_count, v.vat_amount, s.sales_amount,
    COALESCE(s.sales_amount, 0) - COALESCE(v.vat_amount, 0) AS difference,
    v.vat_lines = COALESCE(s.n, 0) AND COALESCE(s.sales_amount, 0) - COALESCE(v.vat_amount, 0) = 0 AS matched
FROM (SELECT doc_no, COUNT(*) AS vat_lines, SUM(amount) AS vat_amount FROM tax_lines WHERE doc_no IS NOT NULL GROUP BY doc_no) v
LEFT JOIN (SELECT doc_no, COUNT(*) AS n, SUM(amount) AS sales_amount FROM sales_lines GROUP BY doc_no) s ON s.doc_no = v.doc_no
