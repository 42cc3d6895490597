-- uses: raw_lines
SELECT count(*) AS flagged_rows, count(*) FILTER (price = 0) AS zero_price,
       count(*) FILTER (description IS NULL) AS missing_description,
       count(*) FILTER (price < 0) AS negative_price,
       count(*) FILTER (customer_id IS NULL) AS missing_customer
FROM raw_lines
WHERE rnd
