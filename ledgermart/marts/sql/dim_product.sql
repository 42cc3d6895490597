-- uses: categorized_lines
SELECT stock_code_norm, count(DISTINCT description_norm) AS description_variant_count,
       count(*) AS source_row_count, min(invoice_day) AS first_seen_date,
       max(invoice_day) AS last_seen_date, product_name_canonical, is_service_code,
       product_category
FROM categorized_lines
GROUP BY ALL
