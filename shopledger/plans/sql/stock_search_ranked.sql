-- Every product matching 'giấy' numbered alphabetically, in pages of ten.
WITH n AS (
    SELECT row_number() OVER (ORDER BY product ASC NULLS FIRST, unit ASC NULLS FIRST,
            wholesale_price ASC NULLS FIRST, qty_on_hand ASC NULLS FIRST) AS row_num,
        product, unit, wholesale_price, qty_on_hand, COUNT(*) OVER () AS total
    FROM stock WHERE lower(product) LIKE '%giấy%'
)
SELECT row_num, product, unit, wholesale_price, qty_on_hand,
    (row_num - 1) // 10 + 1 AS page, CAST(ceil(total / 10.0) AS BIGINT) AS page_count,
    (row_num - 1) // 10 + 1 > 1 AS has_prev, (row_num - 1) // 10 + 1 < ceil(total / 10.0) AS has_next
FROM n
