-- Footer totals of every page of the June 2024 product report, per (employee, customer).
WITH ranked AS (
SELECT *, (row_num - 1) // 15 + 1 AS page FROM (
    SELECT employee, customer, product, qty_sold, qty_returned, avg_unit_price, net_amount,
        row_number() OVER (PARTITION BY employee, customer ORDER BY net_amount DESC NULLS LAST, product ASC NULLS FIRST) AS row_num
    FROM (
        SELECT employee, customer, product,
            SUM(CASE WHEN doc_type IN ('HDBB', 'HDBL') THEN quantity ELSE 0 END) AS qty_sold,
            SUM(CASE WHEN doc_type = 'HHTL' THEN quantity ELSE 0 END) AS qty_returned,
            ROUND(AVG(unit_price), 8) AS avg_unit_price,
            SUM(CASE WHEN doc_type IN ('HDBB', 'HDBL') THEN amount WHEN doc_type = 'HHTL' THEN -amount ELSE 0 END) AS net_amount
        FROM sales_lines WHERE doc_ts >= TIMESTAMP '2024-06-01 00:00:00' AND doc_ts < TIMESTAMP '2024-07-01 00:00:00' GROUP BY employee, customer, product
    ) a
) b
)
SELECT employee, customer, page, COUNT(*) AS rows, SUM(COALESCE(net_amount, 0)) AS page_net_amount FROM ranked GROUP BY employee, customer, page
