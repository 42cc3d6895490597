-- The deliveries in the shape of an export, with each retried line once.
SELECT DISTINCT delivery_row AS source_row, invoice, stock_code, description, quantity,
       invoice_date, CASE WHEN isfinite(price) THEN price END AS price,
       CASE WHEN isfinite(customer_id) THEN customer_id END AS customer_id, country, channel, rnd
FROM delivered_lines
