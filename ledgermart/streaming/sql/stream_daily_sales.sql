-- uses: surviving_lines over delivered_once as delivered
SELECT invoice_day, coalesce(region_name, 'Other') AS region, channel_norm AS channel,
       count(*) FILTER (original_type = 'sale') AS sale_count,
       coalesce(sum(booked_amount) FILTER (original_type = 'sale'), 0)::DOUBLE AS sales_amount,
       count(*) FILTER (original_type = 'return') AS return_count,
       coalesce(-sum(booked_amount) FILTER (original_type = 'return'), 0)::DOUBLE AS returns_amount
FROM delivered
LEFT JOIN country_regions ON country_norm = country_name
WHERE original_type IN ('sale', 'return')
GROUP BY ALL
