-- Monthly net amount per employee beside the previous calendar month's.
WITH m AS (
    SELECT CAST(date_trunc('month', doc_ts) AS DATE) AS month, employee,
        SUM(CASE WHEN doc_type IN ('HDBB', 'HDBL') THEN amount WHEN doc_type = 'HHTL' THEN -amount ELSE 0 END) AS net_amount
    FROM sales_lines GROUP BY 1, 2
)
SELECT a.month, a.employee, a.net_amount, b.net_amount AS prev_net_amount, a.net_amount - b.net_amount AS change
FROM m a LEFT JOIN m b
    ON b.employee IS NOT DISTINCT FROM a.employee AND CAST(b.month + INTERVAL 1 MONTH AS DATE) = a.month
