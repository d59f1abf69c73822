-- Each stock row with its product's quantity sold and returned in the 30 days to 2024-06-28.
SELECT s.product, s.unit, s.qty_on_hand, COALESCE(r.sold, 0) AS sold_30d, COALESCE(r.ret, 0) AS returned_30d
FROM stock s LEFT JOIN (
    SELECT product,
        SUM(CASE WHEN doc_type IN ('HDBB', 'HDBL') THEN quantity END) AS sold,
        SUM(CASE WHEN doc_type = 'HHTL' THEN quantity END) AS ret
    FROM sales_lines
    WHERE doc_ts >= TIMESTAMP '2024-05-30 00:00:00' AND doc_ts < TIMESTAMP '2024-06-29 00:00:00'
    GROUP BY product
) r ON r.product = s.product
