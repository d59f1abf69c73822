-- Document numbers whose lines disagree on time, customer, employee or type.
SELECT * FROM (
    SELECT doc_no, COUNT(*) AS lines,
        COUNT(DISTINCT doc_ts) + MAX(CASE WHEN doc_ts IS NULL THEN 1 ELSE 0 END) AS timestamps,
        COUNT(DISTINCT customer) + MAX(CASE WHEN customer IS NULL THEN 1 ELSE 0 END) AS customers,
        COUNT(DISTINCT employee) + MAX(CASE WHEN employee IS NULL THEN 1 ELSE 0 END) AS employees,
        COUNT(DISTINCT doc_type) + MAX(CASE WHEN doc_type IS NULL THEN 1 ELSE 0 END) AS doc_types
    FROM sales_lines GROUP BY doc_no
) d WHERE timestamps > 1 OR customers > 1 OR employees > 1 OR doc_types > 1
