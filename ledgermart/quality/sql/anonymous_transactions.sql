-- uses: raw_lines
SELECT * FROM raw_lines WHERE customer_id IS NULL
