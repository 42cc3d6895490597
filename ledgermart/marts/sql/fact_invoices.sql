-- uses: fact_lines
WITH exact AS (SELECT *, line_amount::DECIMAL(28, 2) AS amount FROM fact_lines)
SELECT invoice_id, min(invoice_date) AS invoice_date,
       CASE count(DISTINCT customer_id) WHEN 1 THEN any_value(customer_id) END AS customer_id,
       CASE count(DISTINCT country_name) WHEN 1 THEN any_value(country_name) END AS country_name,
       greatest(count(DISTINCT invoice_date), count(DISTINCT customer_id),
                count(DISTINCT country_name)) > 1 AS has_conflict,
       count(*) AS line_count,
       coalesce(sum(amount) FILTER (line_type = 'sale'), 0)::DOUBLE AS sale_total,
       coalesce(sum(amount) FILTER (line_type = 'return'), 0)::DOUBLE AS return_total,
       coalesce(sum(amount) FILTER (line_type = 'shipping'), 0)::DOUBLE AS shipping_total,
       coalesce(sum(amount) FILTER (line_type = 'discount'), 0)::DOUBLE AS discount_total,
       coalesce(sum(amount) FILTER (line_type NOT IN ('sale', 'return', 'shipping', 'discount')),
                0)::DOUBLE AS other_total,
       coalesce(sum(amount), 0)::DOUBLE AS grand_total
FROM exact
GROUP BY invoice_id
