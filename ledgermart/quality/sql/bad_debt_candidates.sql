-- uses: raw_lines
SELECT *
FROM raw_lines
WHERE left(invoice, 1) IN ('A', 'a') OR price < 0
   OR regexp_full_match(stock_code, '[\t-\r\x1c-\x1f\x85\p{Z}]*[Bb][\t-\r\x1c-\x1f\x85\p{Z}]*')
