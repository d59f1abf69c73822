-- Save commands with a NULL customer or document number.
SELECT request_id, requested_at, customer, pos, doc_no, checked,
    CASE WHEN customer IS NULL THEN 'null_customer' ELSE 'null_doc_no' END AS reason
FROM (SELECT r.request_id, r.requested_at, r.khachhang AS customer, CAST(i - 1 AS INTEGER) AS pos,
            r.data[i].chung_tu AS doc_no, r.data[i].checked AS checked
        FROM (SELECT DISTINCT ON (request_id) * FROM vat_requests) r,
            LATERAL (SELECT unnest(range(1, len(r.data) + 1)) AS i) t) c WHERE customer IS NULL OR doc_no IS NULL
