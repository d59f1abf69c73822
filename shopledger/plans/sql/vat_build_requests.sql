-- One save request per customer listing its shown documents, ticked when issued.
SELECT d.customer AS khachhang,
    list(struct_pack(chung_tu := d.doc_no, checked := c.status IS NOT DISTINCT FROM 'đã xuất')
        ORDER BY d.doc_ts DESC, d.doc_no ASC NULLS FIRST) AS data
FROM (
    SELECT customer, doc_no, doc_ts FROM tax_lines
    WHERE customer IS NOT NULL AND doc_ts >= TIMESTAMP '2024-04-01 00:00:00' AND doc_ts <= TIMESTAMP '2024-06-30 00:00:00' GROUP BY customer, doc_no, doc_ts
) d
LEFT JOIN (SELECT clerk, customer, doc_no, updated_at, status FROM (
        SELECT *, row_number() OVER (PARTITION BY customer, doc_no ORDER BY updated_at DESC, status DESC, clerk DESC) AS rn
        FROM vat_status) s WHERE rn = 1) c ON c.customer = d.customer AND c.doc_no = d.doc_no
GROUP BY d.customer
