-- Products that hold at least 60 % of the keyword's distinct runs of three characters, accents aside.
WITH k AS (SELECT DISTINCT substr('sach giao koa', i, 3) AS triple FROM range(1, 12) r(i)),
s AS (SELECT row_number() OVER () AS id, *, replace(strip_accents(lower(product)), 'đ', 'd') AS plain FROM stock WHERE product IS NOT NULL),
m AS (SELECT id, COUNT(*) FILTER (contains(plain, triple)) / COUNT(*) AS score FROM s, k GROUP BY id)
SELECT row_number() OVER (ORDER BY score DESC, product, unit NULLS FIRST, wholesale_price NULLS FIRST, qty_on_hand NULLS FIRST) AS row_num,
    product, unit, wholesale_price, qty_on_hand, score
FROM s JOIN m USING (id) WHERE score >= 0.6
