-- Status rows with no VAT line of the same customer and document.
SELECT * FROM vat_status s
WHERE NOT EXISTS (SELECT 1 FROM tax_lines t WHERE t.customer = s.customer AND t.doc_no = s.doc_no)
