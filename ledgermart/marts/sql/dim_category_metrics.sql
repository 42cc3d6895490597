-- uses: categorized_lines
WITH totals AS (
  SELECT product_category,
         coalesce(sum(booked_amount) FILTER (line_type = 'sale'), 0)::DOUBLE
           AS category_revenue_total,
         coalesce(-sum(booked_amount) FILTER (line_type = 'return'), 0)::DOUBLE
           AS category_returns_total,
         count(*) FILTER (line_type = 'return') AS category_returns_count
  FROM categorized_lines
  WHERE line_type IN ('sale', 'return')
  GROUP BY product_category
)
SELECT *,
       CASE WHEN category_revenue_total = 0 THEN 0
            ELSE round_even(category_returns_total / category_revenue_total * 100 * 100, 0) / 100
       END AS return_rate_pct
FROM totals
