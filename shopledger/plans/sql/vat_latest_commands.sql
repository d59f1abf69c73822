-- The winning save command per (customer, doc_no).
SELECT customer, doc_no, request_id, requested_at, pos, checked,
    CASE WHEN checked THEN 'đã xuất' ELSE 'đã hủy VAT' END AS status
FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer, doc_no ORDER BY requested_at DESC, request_id DESC, pos DESC) AS rn
        FROM (SELECT r.request_id, r.requested_at, r.khachhang AS customer, CAST(i - 1 AS INTEGER) AS pos,
            r.data[i].chung_tu AS doc_no, r.data[i].checked AS checked
        FROM (SELECT DISTINCT ON (request_id) * FROM vat_requests) r,
            LATERAL (SELECT unnest(range(1, len(r.data) + 1)) AS i) t) c WHERE customer IS NOT NULL AND doc_no IS NOT NULL) w WHERE rn = 1) x
