-- Stock rows whose quantity on hand is below the net quantity sold in the 30 days to 2024-06-28.
SELECT product, unit, qty_on_hand, net_sold, net_sold - COALESCE(qty_on_hand, 0) AS shortfall FROM (
    SELECT s.product, s.unit, s.qty_on_hand, COALESCE(r.sold, 0) - COALESCE(r.ret, 0) AS net_sold
    FROM stock s LEFT JOIN (
        SELECT product,
            SUM(CASE WHEN doc_type IN ('HDBB', 'HDBL') THEN quantity END) AS sold,
            SUM(CASE WHEN doc_type = 'HHTL' THEN quantity END) AS ret
        FROM sales_lines
        WHERE doc_ts >= TIMESTAMP '2024-05-30 00:00:00' AND doc_ts < TIMESTAMP '2024-06-29 00:00:00'
        GROUP BY product
    ) r ON r.product = s.product
) x
WHERE net_sold > COALESCE(qty_on_hand, 0)
ORDER BY shortfall DESC, product ASC NULLS FIRST, unit ASC NULLS FIRST
