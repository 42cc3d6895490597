-- uses: settled_lines, customer_metrics
WITH ballots AS (
  SELECT customer_id_norm, country_norm, source_row, line_type = 'sale' AS is_sale
  FROM settled_lines
  WHERE country_norm IS NOT NULL
  QUALIFY is_sale = bool_or(is_sale) OVER (PARTITION BY customer_id_norm)
), winners AS (
  SELECT customer_id_norm AS customer_id, country_norm
  FROM ballots
  GROUP BY customer_id_norm, country_norm
  QUALIFY row_number() OVER (PARTITION BY customer_id_norm
                             ORDER BY count(*) DESC, min(source_row)) = 1
)
SELECT customer_id, coalesce(country_norm, 'UNKNOWN') AS primary_country,
       (primary_country = 'United Kingdom')::INT AS is_uk_customer
FROM customer_metrics
LEFT JOIN winners USING (customer_id)
