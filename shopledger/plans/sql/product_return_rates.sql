-- Quantities sold and returned per product and the share returned.
SELECT product, qty_sold, qty_returned,
    CASE WHEN qty_sold <> 0 THEN CAST(qty_returned AS DOUBLE) / CAST(qty_sold AS DOUBLE) END AS return_rate,
    sale_docs, return_docs
FROM (
    SELECT product,
        SUM(CASE WHEN doc_type IN ('HDBB', 'HDBL') THEN quantity ELSE 0 END) AS qty_sold,
        SUM(CASE WHEN doc_type = 'HHTL' THEN quantity ELSE 0 END) AS qty_returned,
        COUNT(DISTINCT CASE WHEN doc_type IN ('HDBB', 'HDBL') THEN doc_no END) AS sale_docs,
        COUNT(DISTINCT CASE WHEN doc_type = 'HHTL' THEN doc_no END) AS return_docs
    FROM sales_lines GROUP BY product
) a
