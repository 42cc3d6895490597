-- uses: dim_country, dim_date, surviving_lines
-- uses: typed_lines over delivered_once as delivered
WITH missing AS (
  SELECT 'dim_country' AS dimension, country_norm AS missing_key, source_row, rnd
  FROM delivered ANTI JOIN dim_country ON country_norm = country_name
  UNION ALL
  SELECT 'dim_product', stock_code_norm, source_row, rnd
  FROM delivered ANTI JOIN surviving_lines USING (stock_code_norm)
  UNION ALL
  SELECT 'dim_customer', nullif(customer_id_norm, 'ANONYMOUS'), source_row, rnd
  FROM delivered ANTI JOIN surviving_lines USING (customer_id_norm)
  UNION ALL
  SELECT 'dim_date', invoice_day::VARCHAR, source_row, rnd
  FROM delivered ANTI JOIN dim_date ON invoice_day = dim_date.date
)
SELECT dimension, missing_key, count(DISTINCT delivery_row) AS line_count,
       min(batch_no) AS first_batch_no
FROM missing
JOIN delivered_lines ON source_row = delivery_row
WHERE missing_key IS NOT NULL AND missing.rnd IS NOT TRUE
GROUP BY ALL
