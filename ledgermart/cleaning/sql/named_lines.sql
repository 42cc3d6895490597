-- The settled lines with their product's name.
-- uses: settled_lines, canonical_product_names
SELECT settled_lines.*,
       line_type NOT IN ('sale', 'return') AS is_service_line,
       coalesce(product_name_canonical, 'UNKNOWN PRODUCT') AS product_name_canonical
FROM settled_lines
LEFT JOIN canonical_product_names USING (stock_code_norm)
