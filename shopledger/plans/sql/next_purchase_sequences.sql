-- Products bought in a customer's very next purchase after one that holds a given product.
WITH l AS (
    SELECT DISTINCT lower(regexp_replace(nfc_normalize(customer), '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')) AS customer,
        lower(regexp_replace(nfc_normalize(product), '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')) AS product, doc_no, doc_ts
    FROM sales_lines WHERE doc_type IN ('HDBB', 'HDBL') AND customer IS NOT NULL AND product IS NOT NULL AND doc_no IS NOT NULL AND doc_ts IS NOT NULL
), p AS (SELECT customer, doc_no, MIN(doc_ts) AS made FROM l WHERE customer <> 'khách lẻ' GROUP BY ALL),
n AS (SELECT *, lead(doc_no) OVER (PARTITION BY customer ORDER BY made, doc_no) AS next_doc FROM p),
i AS (SELECT DISTINCT customer, doc_no, product FROM l),
h AS (SELECT n.customer, n.doc_no, n.next_doc, i.product FROM n JOIN i USING (customer, doc_no) WHERE next_doc IS NOT NULL),
f AS (SELECT product, COUNT(*) AS followed FROM h GROUP BY product)
SELECT h.product, i.product AS next_product, COUNT(*) AS times, COUNT(DISTINCT h.customer) AS customers, COUNT(*) / any_value(f.followed) AS share
FROM h JOIN i ON i.customer = h.customer AND i.doc_no = h.next_doc JOIN f ON f.product = h.product
GROUP BY h.product, i.product
