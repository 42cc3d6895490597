-- uses: settled_lines, customer_activity
WITH channels AS (
  SELECT customer_id_norm AS customer_id, channel_norm AS channel
  FROM settled_lines
  GROUP BY customer_id_norm, channel_norm
  QUALIFY row_number() OVER (PARTITION BY customer_id_norm ORDER BY count(*) DESC, channel_norm) = 1
)
SELECT customer_id, channel, first_invoice_date, last_invoice_date, invoice_count, country_count,
       round_even(revenue * 100, 0) / 100 AS total_revenue, total_quantity, order_count,
       coalesce(round_even(total_revenue / nullif(order_count, 0) * 100, 0) / 100, 0)
         AS avg_order_value,
       has_returns
FROM customer_activity
JOIN channels USING (customer_id)
WHERE customer_id <> 'ANONYMOUS'
