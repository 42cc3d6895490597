-- uses: settled_lines
WITH contents AS (
  SELECT invoice, stock_code_norm AS code, count(*) OVER (PARTITION BY stock_code_norm) AS baskets
  FROM settled_lines
  WHERE line_type = 'sale' AND invoice IS NOT NULL
  GROUP BY invoice, stock_code_norm
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
       b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT invoice) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents AS a
JOIN contents AS b ON a.invoice = b.invoice AND a.code < b.code
GROUP BY a.code, b.code, a.baskets, b.baskets
HAVING count(*) >= 5
