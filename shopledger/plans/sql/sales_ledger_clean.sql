-- Usable ledger lines with one spelling per name, equal lines once.
WITH employee_forms AS (
    SELECT employee AS stored, NULLIF(regexp_replace(nfc_normalize(employee), '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g'), '') AS form, COUNT(*) AS lines
    FROM sales_lines GROUP BY 1, 2
), employee_names AS (
    SELECT lower(form) AS same, form AS name FROM employee_forms WHERE form IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY lower(form) ORDER BY SUM(lines) DESC, form) = 1
), customer_forms AS (
    SELECT customer AS stored, NULLIF(regexp_replace(nfc_normalize(customer), '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g'), '') AS form, COUNT(*) AS lines
    FROM sales_lines GROUP BY 1, 2
), customer_names AS (
    SELECT lower(form) AS same, form AS name FROM customer_forms WHERE form IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY lower(form) ORDER BY SUM(lines) DESC, form) = 1
), product_forms AS (
    SELECT product AS stored, NULLIF(regexp_replace(nfc_normalize(product), '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g'), '') AS form, COUNT(*) AS lines
    FROM sales_lines GROUP BY 1, 2
), product_names AS (
    SELECT lower(form) AS same, form AS name FROM product_forms WHERE form IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY lower(form) ORDER BY SUM(lines) DESC, form) = 1
)
SELECT l.doc_no, l.doc_ts, l.doc_type, en.name AS employee, cn.name AS customer, pn.name AS product,
    l.quantity, l.unit_price, l.amount, COUNT(*) AS copies
FROM sales_lines l
LEFT JOIN employee_forms ef ON ef.stored = l.employee LEFT JOIN employee_names en ON en.same = lower(ef.form)
LEFT JOIN customer_forms cf ON cf.stored = l.customer LEFT JOIN customer_names cn ON cn.same = lower(cf.form)
LEFT JOIN product_forms pf ON pf.stored = l.product LEFT JOIN product_names pn ON pn.same = lower(pf.form)
WHERE l.doc_no IS NOT NULL AND l.doc_ts IS NOT NULL AND l.amount IS NOT NULL
GROUP BY ALL
