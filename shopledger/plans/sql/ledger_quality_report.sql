-- Ledger rows failing each basic quality check.
WITH c AS (
    SELECT
        COUNT(*) FILTER (WHERE employee IS NULL) AS null_employee,
        COUNT(*) FILTER (WHERE customer IS NULL) AS null_customer,
        COUNT(*) FILTER (WHERE product IS NULL) AS null_product,
        COUNT(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
        COUNT(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
        COUNT(*) FILTER (WHERE amount IS NULL) AS null_amount,
        COUNT(*) FILTER (WHERE doc_type IS NULL OR doc_type NOT IN ('HDBB', 'HDBL', 'HHTL')) AS unknown_doc_type,
        COUNT(*) FILTER (WHERE regexp_matches(employee, '^\s|\s$') OR regexp_matches(customer, '^\s|\s$')
            OR regexp_matches(product, '^\s|\s$')) AS padded_name,
        COUNT(*) FILTER (WHERE nfc_normalize(employee) <> employee OR nfc_normalize(customer) <> customer
            OR nfc_normalize(product) <> product) AS non_nfc_name,
        COUNT(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND amount IS NOT NULL
            AND amount <> quantity * unit_price) AS amount_mismatch,
        COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_lines) d) AS repeated_row
    FROM sales_lines
)
SELECT check_name, failing_rows FROM c
UNPIVOT (failing_rows FOR check_name IN (null_employee, null_customer, null_product, null_quantity,
    null_unit_price, null_amount, unknown_doc_type, padded_name, non_nfc_name, amount_mismatch, repeated_row))
