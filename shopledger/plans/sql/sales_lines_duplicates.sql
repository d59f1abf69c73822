-- Ledger rows that occur more than once with identical values.
SELECT doc_no, doc_ts, doc_type, employee, customer, product, quantity, unit_price, amount, COUNT(*) AS copies
FROM sales_lines
GROUP BY doc_no, doc_ts, doc_type, employee, customer, product, quantity, unit_price, amount
HAVING COUNT(*) > 1
