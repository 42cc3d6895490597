-- The named lines with their product's category.
-- uses: named_lines, keyword_categories
SELECT named_lines.*,
       is_service_code IS TRUE AS is_service_code,
       coalesce(product_category, 'Other') AS product_category
FROM named_lines
LEFT JOIN keyword_categories USING (stock_code_norm)
