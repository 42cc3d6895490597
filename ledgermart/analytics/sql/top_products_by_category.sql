-- uses: categorized_lines
WITH sellers AS (
  SELECT product_category, stock_code_norm, product_name_canonical,
         sum(booked_amount) FILTER (line_type = 'sale') AS sold,
         coalesce(sum(booked_amount) FILTER (line_type = 'return'), 0) AS returned
  FROM categorized_lines
  GROUP BY ALL
  HAVING bool_or(line_type = 'sale')
)
SELECT product_category,
       row_number() OVER (PARTITION BY product_category
                          ORDER BY sold + returned DESC, stock_code_norm)::INT AS ordinal,
       stock_code_norm, product_name_canonical, sold::DOUBLE AS sales_amount,
       (-returned)::DOUBLE AS returns_amount, (sold + returned)::DOUBLE AS net_revenue,
       sold::DOUBLE / nullif(sum(sold) OVER (PARTITION BY product_category), 0)::DOUBLE
         AS category_share
FROM sellers
QUALIFY ordinal <= 10
