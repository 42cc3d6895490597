-- uses: raw_lines
WITH trimmed AS (
  SELECT *, upper(regexp_replace(
           stock_code, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS code
  FROM raw_lines
)
SELECT * EXCLUDE (code)
FROM trimmed
WHERE starts_with(code, 'GIFT_')
   OR code IN ('POST', 'DOT', 'D', 'M', 'ADJUST', 'S', 'AMAZONFEE', 'CRUK', 'BANK CHARGES',
               'TEST001', 'TEST002', 'B', 'GIFT')
