-- uses: counted_lines
WITH observed AS (
  SELECT rnd::VARCHAR AS flag,
         unnest(['exact_duplicate', 'negative_price', 'zero_price', 'desc_missing',
                 'customer_missing', 'line_type']) AS subject,
         unnest([(copies > 1)::VARCHAR, ((price < 0) IS TRUE)::VARCHAR,
                 ((price = 0) IS TRUE)::VARCHAR, (description IS NULL)::VARCHAR,
                 (customer_id IS NULL)::VARCHAR, original_type]) AS label
  FROM counted_lines
  WHERE rnd IS NOT NULL
), cells AS (
  SELECT subject, coalesce(flag, 'All') AS rnd_value, coalesce(label, 'All') AS subject_value,
         count(*) AS lines
  FROM observed
  GROUP BY subject, CUBE (flag, label)
)
SELECT subject, rnd_value, subject_value, coalesce(lines, 0) AS row_count
FROM (SELECT DISTINCT subject, rnd_value FROM cells)
JOIN (SELECT DISTINCT subject, subject_value FROM cells) USING (subject)
LEFT JOIN cells USING (subject, rnd_value, subject_value)
