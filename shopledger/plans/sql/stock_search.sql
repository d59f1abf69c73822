-- Page 1 (10 rows) of stocked products whose lower-cased name contains 'bút'.
SELECT product, unit, wholesale_price, qty_on_hand
FROM stock
WHERE lower(product) LIKE '%bút%'
ORDER BY product ASC NULLS FIRST, unit ASC NULLS FIRST, wholesale_price ASC NULLS FIRST, qty_on_hand ASC NULLS FIRST
LIMIT 10
