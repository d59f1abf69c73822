-- Page 1 (15 rows) of the products one employee sold the walk-in customer in June 2024.
SELECT product, qty_sold, qty_returned, avg_unit_price, net_amount,
    row_number() OVER (ORDER BY net_amount DESC NULLS LAST, product ASC NULLS FIRST) AS row_num
FROM (
    SELECT product,
        SUM(CASE WHEN doc_type IN ('HDBB', 'HDBL') THEN quantity ELSE 0 END) AS qty_sold,
        SUM(CASE WHEN doc_type = 'HHTL' THEN quantity ELSE 0 END) AS qty_returned,
        ROUND(AVG(unit_price), 8) AS avg_unit_price,
        SUM(CASE WHEN doc_type IN ('HDBB', 'HDBL') THEN amount WHEN doc_type = 'HHTL' THEN -amount ELSE 0 END) AS net_amount
    FROM sales_lines
    WHERE employee = 'Trần Thị Khoa' AND customer = 'Khách lẻ' AND doc_ts >= TIMESTAMP '2024-06-01 00:00:00' AND doc_ts < TIMESTAMP '2024-07-01 00:00:00'
    GROUP BY product
) r
ORDER BY net_amount DESC NULLS LAST, product ASC NULLS FIRST
LIMIT 15
