-- One record per customer of the sales and VAT lines.
WITH l AS (
    SELECT customer, NULL AS tax_id, NULL AS invoice_name, CASE WHEN doc_type IN ('HDBB', 'HDBL') THEN doc_ts END AS sold_at FROM sales_lines
    UNION ALL
    SELECT customer, NULLIF(tax_id, ''), NULLIF(invoice_name, ''), NULL FROM tax_lines
), f AS (
    SELECT *, regexp_replace(nfc_normalize(customer), '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g') AS name FROM l
), n AS (SELECT *, lower(name) AS customer_key FROM f WHERE name <> ''),
names AS (
    SELECT customer_key, name FROM n GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY COUNT(*) DESC, name) = 1
), codes AS (
    SELECT customer_key, tax_id FROM n WHERE tax_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY COUNT(*) DESC, tax_id) = 1
), invoices AS (
    SELECT customer_key, invoice_name FROM n WHERE invoice_name IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY COUNT(*) DESC, invoice_name) = 1
), totals AS (
    SELECT customer_key, list_sort(list(DISTINCT customer)) AS spellings, COUNT(DISTINCT tax_id) AS tax_id_count,
        MIN(sold_at) AS first_sale, MAX(sold_at) AS last_sale
    FROM n GROUP BY 1
)
SELECT customer_key, name, spellings, tax_id, invoice_name, tax_id_count, first_sale, last_sale
FROM totals JOIN names USING (customer_key) LEFT JOIN codes USING (customer_key) LEFT JOIN invoices USING (customer_key)
