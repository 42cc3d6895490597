-- uses: settled_lines, dim_customer
WITH totals AS (
  SELECT year(invoice_day)::INT AS year, quarter(invoice_day)::INT AS quarter, customer_tier,
         count(DISTINCT customer_id_norm) FILTER (line_type = 'sale') AS buyers,
         count(DISTINCT invoice) FILTER (line_type = 'sale') AS order_count,
         coalesce(sum(booked_amount) FILTER (line_type = 'sale'), 0)::DOUBLE AS sales_amount,
         coalesce(-sum(booked_amount) FILTER (line_type = 'return'), 0)::DOUBLE AS returns_amount
  FROM settled_lines
  JOIN dim_customer ON customer_id_norm = dim_customer.customer_id
  WHERE line_type IN ('sale', 'return') AND invoice_day IS NOT NULL
  GROUP BY ALL
)
SELECT *,
       sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY year, quarter), 0) AS sales_share
FROM totals
