-- uses: categorized_lines, dim_country
SELECT invoice_day AS invoice_date, country_name, channel_norm AS channel, product_category,
       coalesce(sum(booked_amount) FILTER (line_type = 'sale'), 0)::DOUBLE AS sales_amount,
       count(DISTINCT invoice) FILTER (line_type = 'sale') AS sales_orders,
       count(DISTINCT customer_id_norm) FILTER (line_type = 'sale') AS sales_customers,
       coalesce(sum(quantity) FILTER (line_type = 'sale'), 0)::BIGINT AS sales_quantity,
       coalesce(-sum(booked_amount) FILTER (line_type = 'return'), 0)::DOUBLE
         AS returns_amount_abs,
       count(DISTINCT invoice) FILTER (line_type = 'return') AS returns_orders,
       coalesce(sum(booked_amount) FILTER (line_type = 'shipping'), 0)::DOUBLE AS shipping_amount,
       coalesce(-sum(booked_amount) FILTER (line_type = 'discount'), 0)::DOUBLE
         AS discounts_amount_abs,
       coalesce(sum(booked_amount) FILTER (line_type = 'cancelled_sale'), 0)::DOUBLE
         AS cancelled_sales_amount,
       count(DISTINCT invoice) FILTER (line_type = 'cancelled_sale') AS cancelled_sales_orders,
       strftime(invoice_day, '%Y-%m') AS year_month, region, is_uk
FROM categorized_lines
JOIN dim_country ON country_norm IS NOT DISTINCT FROM country_name
WHERE line_type IN ('sale', 'return', 'shipping', 'discount')
   OR (line_type = 'cancelled_sale' AND booked_amount > 0)
GROUP BY ALL
