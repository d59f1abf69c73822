-- Per save request: deliveries, ticked, cancelled and unusable items, repeated documents.
WITH r AS (
    SELECT request_id, MAX(requested_at) AS requested_at, MAX(khachhang) AS customer, COUNT(*) AS deliveries,
        arg_max(data, requested_at) AS data
    FROM vat_requests GROUP BY request_id
)
SELECT request_id, requested_at, customer, deliveries,
    COALESCE(len(data), 0) AS items,
    COALESCE(len(list_filter(data, lambda x: COALESCE(x.checked, false))), 0) AS issued_items,
    COALESCE(len(data), 0) - COALESCE(len(list_filter(data, lambda x: COALESCE(x.checked, false))), 0) AS cancelled_items,
    CASE WHEN customer IS NULL THEN COALESCE(len(data), 0)
        ELSE COALESCE(len(list_filter(data, lambda x: x.chung_tu IS NULL)), 0) END AS rejected_items,
    (SELECT COUNT(*) FROM (SELECT u.d FROM (SELECT unnest(list_transform(data, lambda x: x.chung_tu)) AS d) u
        WHERE u.d IS NOT NULL GROUP BY u.d HAVING COUNT(*) > 1) q) AS repeated_docs
FROM r
