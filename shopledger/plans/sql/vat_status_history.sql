-- Changes of each document's VAT status, from the saves behind it.
WITH saves AS (
    SELECT DISTINCT * FROM vat_status_changes WHERE customer IS NOT NULL AND doc_no IS NOT NULL
), stepped AS (
    SELECT *, lag(status) OVER w AS previous_status, row_number() OVER w AS n
    FROM saves WINDOW w AS (PARTITION BY customer, doc_no ORDER BY saved_at, save_id)
), changes AS (
    SELECT * FROM stepped WHERE n = 1 OR status IS DISTINCT FROM previous_status
)
SELECT c.save_id, c.customer, c.doc_no, c.saved_at AS changed_at, c.clerk, c.previous_status, c.status,
       CASE WHEN c.status = 'đã hủy VAT' THEN (
           SELECT max(i.saved_at) FROM changes i
           WHERE i.customer = c.customer AND i.doc_no = c.doc_no AND i.n < c.n AND i.status = 'đã xuất'
       ) END AS issued_at
FROM changes c
