-- (customer, doc_no) keys holding more than one status row.
SELECT customer, doc_no, COUNT(*) AS rows, COUNT(DISTINCT status) AS statuses,
    (COUNT(DISTINCT clerk) + MAX(CASE WHEN clerk IS NULL THEN 1 ELSE 0 END) > 1
     OR COUNT(DISTINCT updated_at) + MAX(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) > 1
     OR COUNT(DISTINCT status) + MAX(CASE WHEN status IS NULL THEN 1 ELSE 0 END) > 1) AS disagree,
    MAX(updated_at) AS latest_updated_at
FROM vat_status GROUP BY customer, doc_no HAVING COUNT(*) >= 2
