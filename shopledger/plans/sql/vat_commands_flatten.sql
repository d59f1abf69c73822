-- One command per listed document of each (deduplicated) save request.
SELECT request_id, requested_at, customer, pos, doc_no, checked,
    CASE WHEN checked THEN 'đã xuất' ELSE 'đã hủy VAT' END AS status
FROM (SELECT r.request_id, r.requested_at, r.khachhang AS customer, CAST(i - 1 AS INTEGER) AS pos,
            r.data[i].chung_tu AS doc_no, r.data[i].checked AS checked
        FROM (SELECT DISTINCT ON (request_id) * FROM vat_requests) r,
            LATERAL (SELECT unnest(range(1, len(r.data) + 1)) AS i) t) c
