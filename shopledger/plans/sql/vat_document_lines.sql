-- The lines of the document holding the table's first line, in line order.
SELECT row_number() OVER (ORDER BY line_id) AS line_no, doc_no, doc_ts, customer, product, quantity, unit, unit_price, amount
FROM tax_lines
WHERE doc_no = (SELECT doc_no FROM tax_lines ORDER BY line_id LIMIT 1)
ORDER BY line_no
