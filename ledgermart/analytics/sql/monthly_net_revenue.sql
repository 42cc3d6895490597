-- uses: settled_lines, dim_date
WITH months AS (
  SELECT year_month, is_last_incomplete_month,
         coalesce(sum(booked_amount) FILTER (line_type = 'sale'), 0)::DOUBLE AS sales_amount,
         coalesce(-sum(booked_amount) FILTER (line_type = 'return'), 0)::DOUBLE AS returns_amount,
         coalesce(-sum(booked_amount) FILTER (line_type = 'discount'), 0)::DOUBLE
           AS discounts_amount,
         coalesce(sum(booked_amount) FILTER (line_type = 'shipping'), 0)::DOUBLE AS shipping_amount,
         coalesce(sum(booked_amount) FILTER (line_type IN ('sale', 'return', 'discount')),
                  0)::DOUBLE AS net_revenue
  FROM dim_date
  LEFT JOIN settled_lines ON invoice_day = dim_date.date
  GROUP BY ALL
)
SELECT * EXCLUDE (is_last_incomplete_month),
       returns_amount / nullif(sales_amount, 0) AS return_share,
       CASE WHEN NOT is_last_incomplete_month
            THEN (net_revenue - lag(net_revenue) OVER in_order)
                 / nullif(abs(lag(net_revenue) OVER in_order), 0) END AS growth,
       is_last_incomplete_month
FROM months
WINDOW in_order AS (ORDER BY year_month)
