-- Stock rows, products and quantity per stock state.
SELECT CASE WHEN qty_on_hand < 0 THEN 'negative' WHEN qty_on_hand > 0 THEN 'in_stock' ELSE 'none' END AS stock_state,
    COUNT(*) AS rows, COUNT(DISTINCT product) AS products, SUM(COALESCE(qty_on_hand, 0)) AS qty_total
FROM stock GROUP BY 1
