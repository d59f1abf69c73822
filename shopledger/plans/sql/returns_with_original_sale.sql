-- Returned lines beside the latest earlier sale of the same product to the same customer.
WITH r AS (SELECT row_number() OVER () AS id, * FROM sales_lines WHERE doc_type = 'HHTL'),
s AS (
    SELECT r.id, s.doc_no, s.doc_ts, s.unit_price,
        row_number() OVER (PARTITION BY r.id ORDER BY s.doc_ts DESC, s.doc_no DESC NULLS LAST, s.unit_price DESC NULLS LAST) AS n
    FROM r JOIN sales_lines s ON s.customer = r.customer AND s.product = r.product AND s.doc_ts <= r.doc_ts
    WHERE s.doc_type IN ('HDBB', 'HDBL')
)
SELECT r.doc_no, r.doc_ts, r.customer, r.product, r.quantity, r.unit_price, s.doc_no AS sale_doc_no, s.doc_ts AS sale_ts,
    s.unit_price AS sale_unit_price, r.unit_price - s.unit_price AS price_difference
FROM r LEFT JOIN s ON s.id = r.id AND s.n = 1
