-- uses: raw_lines
SELECT rnd, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM raw_lines
WHERE rnd IS NOT NULL
GROUP BY rnd
