-- Pairs of customer names at most two edits apart without their accents.
WITH s AS (
    SELECT lower(regexp_replace(nfc_normalize(customer), '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')) AS name, COUNT(*) AS lines
    FROM sales_lines WHERE customer IS NOT NULL GROUP BY 1
), n AS (SELECT *, replace(strip_accents(name), 'đ', 'd') AS plain FROM s WHERE name <> '')
SELECT a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.plain, b.plain) AS INTEGER) AS distance, a.lines AS lines_a, b.lines AS lines_b
FROM n a JOIN n b ON a.name < b.name AND levenshtein(a.plain, b.plain) <= 2
