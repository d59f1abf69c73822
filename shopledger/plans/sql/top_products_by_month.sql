-- The ten products with the highest net amount in each month.
SELECT month, CAST(rank_no AS INTEGER) AS rank_no, product, net_amount FROM (
    SELECT month, product, net_amount,
        row_number() OVER (PARTITION BY month ORDER BY net_amount DESC NULLS LAST, product ASC) AS rank_no
    FROM (
        SELECT CAST(date_trunc('month', doc_ts) AS DATE) AS month, product,
            SUM(CASE WHEN doc_type IN ('HDBB', 'HDBL') THEN amount WHEN doc_type = 'HHTL' THEN -amount ELSE 0 END) AS net_amount
        FROM sales_lines WHERE product IS NOT NULL GROUP BY 1, 2
    ) a
) b WHERE rank_no <= 10
