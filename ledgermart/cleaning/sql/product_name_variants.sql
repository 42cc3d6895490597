-- uses: named_lines
SELECT stock_code_norm, description_norm, is_description_placeholder, count(*) AS line_count,
       count(*) FILTER (line_type IN ('sale', 'return')) AS trade_line_count,
       min(invoice_day) AS first_seen_date, max(invoice_day) AS last_seen_date,
       product_name_canonical
FROM named_lines
WHERE stock_code_norm IS NOT NULL AND description_norm <> product_name_canonical
GROUP BY ALL
