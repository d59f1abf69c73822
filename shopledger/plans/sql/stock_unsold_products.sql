-- Stock rows whose product never appears on a sale line.
SELECT product, unit, wholesale_price, qty_on_hand FROM stock s
WHERE NOT EXISTS (SELECT 1 FROM sales_lines l WHERE l.doc_type IN ('HDBB', 'HDBL') AND l.product = s.product)
