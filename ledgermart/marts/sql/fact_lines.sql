-- The rows of all three line facts.
-- uses: named_lines, dim_country
SELECT invoice AS invoice_id, invoice_day AS invoice_date, customer_id_norm AS customer_id,
       channel_norm AS channel, country_name, stock_code_norm, description_norm,
       product_name_canonical, quantity, round_even(price * 100, 0) / 100 + 0.0 AS unit_price,
       booked_amount::DOUBLE AS line_amount, line_type, is_service_line, is_anonymous_customer,
       strftime(invoice_day, '%Y-%m') AS year_month, is_uk, region,
       coalesce(sum(booked_amount) OVER same_invoice, 0)::DOUBLE AS invoice_total,
       count(*) OVER same_invoice AS invoice_item_count
FROM named_lines
JOIN dim_country ON country_norm IS NOT DISTINCT FROM country_name
WINDOW same_invoice AS (PARTITION BY invoice, line_type = 'sale', line_type = 'return')
