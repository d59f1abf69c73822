-- Customers whose VAT lines carry two or more distinct tax codes.
SELECT customer, len(ids) AS tax_id_count, ids AS tax_ids, documents, untaxed_documents FROM (
    SELECT customer, list_sort(list(DISTINCT tax_id) FILTER (WHERE tax_id IS NOT NULL)) AS ids,
        COUNT(DISTINCT doc_no) AS documents,
        COUNT(DISTINCT doc_no) FILTER (WHERE tax_id IS NULL) AS untaxed_documents
    FROM tax_lines WHERE customer IS NOT NULL GROUP BY customer
) c WHERE len(ids) >= 2
