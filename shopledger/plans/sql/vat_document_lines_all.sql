-- Every VAT line numbered within its document number, with the document total.
SELECT line_id,
    row_number() OVER (PARTITION BY doc_no ORDER BY line_id) AS line_no,
    doc_no, doc_ts, customer, product, quantity, unit, unit_price, amount,
    SUM(COALESCE(amount, 0)) OVER (PARTITION BY doc_no) AS doc_total
FROM tax_lines
