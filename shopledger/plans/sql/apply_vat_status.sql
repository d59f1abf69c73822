-- The next VAT status snapshot after applying every save request.
SELECT s.clerk, s.customer, s.doc_no,
    CASE WHEN w.customer IS NOT NULL THEN w.requested_at ELSE s.updated_at END AS updated_at,
    CASE WHEN w.customer IS NOT NULL THEN (CASE WHEN w.checked THEN 'đã xuất' ELSE 'đã hủy VAT' END) ELSE s.status END AS status
FROM vat_status s LEFT JOIN (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer, doc_no ORDER BY requested_at DESC, request_id DESC, pos DESC) AS rn
        FROM (SELECT r.request_id, r.requested_at, r.khachhang AS customer, CAST(i - 1 AS INTEGER) AS pos,
            r.data[i].chung_tu AS doc_no, r.data[i].checked AS checked
        FROM (SELECT DISTINCT ON (request_id) * FROM vat_requests) r,
            LATERAL (SELECT unnest(range(1, len(r.data) + 1)) AS i) t) c WHERE customer IS NOT NULL AND doc_no IS NOT NULL) w WHERE rn = 1) w ON s.customer = w.customer AND s.doc_no = w.doc_no
UNION ALL
SELECT 'ketoan', w.customer, w.doc_no, w.requested_at, CASE WHEN w.checked THEN 'đã xuất' ELSE 'đã hủy VAT' END
FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer, doc_no ORDER BY requested_at DESC, request_id DESC, pos DESC) AS rn
        FROM (SELECT r.request_id, r.requested_at, r.khachhang AS customer, CAST(i - 1 AS INTEGER) AS pos,
            r.data[i].chung_tu AS doc_no, r.data[i].checked AS checked
        FROM (SELECT DISTINCT ON (request_id) * FROM vat_requests) r,
            LATERAL (SELECT unnest(range(1, len(r.data) + 1)) AS i) t) c WHERE customer IS NOT NULL AND doc_no IS NOT NULL) w WHERE rn = 1) w
WHERE NOT EXISTS (SELECT 1 FROM vat_status s WHERE s.customer = w.customer AND s.doc_no = w.doc_no)
