-- uses: surviving_lines
SELECT 'stock_code_to_many_descriptions' AS issue_type, stock_code_norm AS entity,
       count(DISTINCT description_norm) AS variant_count
FROM surviving_lines GROUP BY stock_code_norm HAVING variant_count > 1
UNION ALL
SELECT 'description_to_many_stock_codes', description_norm,
       count(DISTINCT stock_code_norm) AS variant_count
FROM surviving_lines GROUP BY description_norm HAVING variant_count > 1
