-- Customers by month of first purchase, and what they bought in each later month.
WITH m AS (
    SELECT lower(regexp_replace(nfc_normalize(customer), '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')) AS who,
        CAST(date_trunc('month', doc_ts) AS DATE) AS month, SUM(COALESCE(amount, 0)) AS amount
    FROM sales_lines WHERE doc_type IN ('HDBB', 'HDBL') AND customer IS NOT NULL AND doc_ts IS NOT NULL
    GROUP BY 1, 2
), f AS (SELECT who, MIN(month) AS cohort FROM m WHERE who <> 'khách lẻ' GROUP BY who),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort)
SELECT f.cohort, m.month, CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_since, s.cohort_size,
    COUNT(*) AS customers, COUNT(*) / s.cohort_size AS retention, SUM(m.amount) AS sale_amount
FROM m JOIN f USING (who) JOIN s ON s.cohort = f.cohort
GROUP BY f.cohort, m.month, s.cohort_size
