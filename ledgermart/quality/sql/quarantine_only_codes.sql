-- uses: raw_lines
SELECT stock_code, count(*) AS flagged_rows, count(*) OVER () AS code_count
FROM raw_lines
WHERE stock_code IS NOT NULL
GROUP BY stock_code
HAVING bool_and(rnd IS TRUE)
