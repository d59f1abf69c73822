-- Purchases grouped into visits: a line 24 hours or more after the one before begins a new one.
WITH l AS (
    SELECT lower(regexp_replace(nfc_normalize(customer), '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')) AS customer, doc_no, doc_ts, COALESCE(amount, 0) AS amount
    FROM sales_lines WHERE doc_type IN ('HDBB', 'HDBL') AND doc_ts IS NOT NULL AND customer IS NOT NULL
), g AS (
    SELECT *, CASE WHEN doc_ts < lag(doc_ts) OVER (PARTITION BY customer ORDER BY doc_ts) + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins
    FROM l WHERE customer NOT IN ('', 'khách lẻ')
), n AS (SELECT *, SUM(begins) OVER (PARTITION BY customer ORDER BY doc_ts) AS visit FROM g),
v AS (
    SELECT customer, visit, MIN(doc_ts) AS visit_start, MAX(doc_ts) AS visit_end, COUNT(DISTINCT doc_no) AS documents, SUM(amount) AS amount
    FROM n GROUP BY customer, visit
)
SELECT customer, visit_start, visit_end, documents, amount,
    CAST(CAST(visit_start AS DATE) - CAST(lag(visit_end) OVER (PARTITION BY customer ORDER BY visit) AS DATE) AS INTEGER) AS days_since_last
FROM v
