-- The activity of every customer, the anonymous one included, with unrounded revenue.
-- uses: settled_lines
SELECT customer_id_norm AS customer_id, min(invoice_day) AS first_invoice_date,
       max(invoice_day) AS last_invoice_date, count(DISTINCT invoice) AS invoice_count,
       count(DISTINCT country_norm) AS country_count,
       coalesce(sum(exact_amount) FILTER (line_type = 'sale'), 0)::DOUBLE AS revenue,
       coalesce(sum(quantity) FILTER (line_type = 'sale'), 0)::BIGINT AS total_quantity,
       count(DISTINCT invoice) FILTER (line_type = 'sale') AS order_count,
       bool_or(line_type = 'return')::INT AS has_returns
FROM settled_lines
GROUP BY customer_id_norm
