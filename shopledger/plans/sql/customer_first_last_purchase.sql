-- First and last purchase, purchase documents and active days per customer.
SELECT customer, MIN(doc_ts) AS first_ts, MAX(doc_ts) AS last_ts,
    COUNT(DISTINCT doc_no) AS sale_docs, COUNT(DISTINCT CAST(doc_ts AS DATE)) AS active_days
FROM sales_lines
WHERE doc_type IN ('HDBB', 'HDBL') AND customer IS NOT NULL
GROUP BY customer
