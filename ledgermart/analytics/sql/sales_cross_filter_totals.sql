-- uses: fact_sales_lines, keyword_categories
SELECT concat(1 - grouping(year_month), 1 - grouping(region), 1 - grouping(channel),
              1 - grouping(product_category)) AS filter_mask,
       year_month, region, channel, product_category,
       sum(line_amount::DECIMAL(28, 2))::DOUBLE AS sales_amount,
       sum(quantity)::BIGINT AS sales_quantity, count(DISTINCT invoice_id) AS sales_orders,
       count(DISTINCT customer_id) AS sales_customers
FROM fact_sales_lines
JOIN keyword_categories USING (stock_code_norm)
GROUP BY CUBE (year_month, region, channel, product_category)
HAVING count(*) > 0
