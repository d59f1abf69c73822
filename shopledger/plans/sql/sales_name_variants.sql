-- Employee and customer names stored in several spellings of one canonical name.
WITH v AS (
    SELECT 'employee' AS column_name, employee AS value, COUNT(*) AS n FROM sales_lines WHERE employee IS NOT NULL GROUP BY employee
    UNION ALL
    SELECT 'customer', customer, COUNT(*) FROM sales_lines WHERE customer IS NOT NULL GROUP BY customer
)
SELECT column_name, lower(regexp_replace(nfc_normalize(value), '^\s+|\s+$', '', 'g')) AS canonical,
    COUNT(*) AS variants, list_sort(list(value)) AS spellings, SUM(n) AS rows
FROM v GROUP BY 1, 2 HAVING COUNT(*) >= 2
