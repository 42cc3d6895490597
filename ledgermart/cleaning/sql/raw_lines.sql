-- The export, with NaN and infinity read as null.
SELECT source_row, invoice, stock_code, description, quantity, invoice_date,
       CASE WHEN isfinite(price) THEN price END AS price,
       CASE WHEN isfinite(customer_id) THEN customer_id END AS customer_id,
       country, channel, rnd
FROM invoice_lines
