-- uses: raw_lines
SELECT count(*) FILTER (customer_id IS NULL) AS both_missing,
       count(customer_id) AS only_channel_missing
FROM raw_lines
WHERE channel IS NULL
