-- One current status row per (customer, doc_no).
SELECT * FROM (SELECT clerk, customer, doc_no, updated_at, status FROM (
        SELECT *, row_number() OVER (PARTITION BY customer, doc_no ORDER BY updated_at DESC, status DESC, clerk DESC) AS rn
        FROM vat_status) s WHERE rn = 1) c
