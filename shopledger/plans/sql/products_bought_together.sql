-- Pairs of products that share a sale document, with their lift.
WITH b AS (
    SELECT DISTINCT doc_no, product FROM sales_lines
    WHERE doc_type IN ('HDBB', 'HDBL') AND doc_no IS NOT NULL AND product IS NOT NULL
), p AS (SELECT product, COUNT(*) AS docs FROM b GROUP BY product)
SELECT x.product AS product_a, y.product AS product_b, COUNT(*) AS docs_together, pa.docs AS docs_a, pb.docs AS docs_b,
    COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT doc_no) FROM b) / (pa.docs::DOUBLE * pb.docs) AS lift
FROM b x JOIN b y ON x.doc_no = y.doc_no AND x.product < y.product
JOIN p pa ON pa.product = x.product JOIN p pb ON pb.product = y.product
GROUP BY x.product, y.product, pa.docs, pb.docs
