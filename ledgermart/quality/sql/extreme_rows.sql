-- uses: raw_lines
WITH ranked AS (
  SELECT 'quantity' AS extreme_metric,
         row_number() OVER (ORDER BY abs(quantity) DESC, source_row)::INT AS ordinal, *
  FROM raw_lines WHERE quantity IS NOT NULL
  UNION ALL
  SELECT 'price', row_number() OVER (ORDER BY abs(price) DESC, source_row)::INT, *
  FROM raw_lines WHERE price IS NOT NULL
)
SELECT * EXCLUDE (invoice_date, rnd) FROM ranked WHERE ordinal <= 20
