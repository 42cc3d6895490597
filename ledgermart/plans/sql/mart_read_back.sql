-- uses: fact_sales_lines, fact_return_lines, fact_service_lines, fact_daily_summary
-- uses: dim_product, dim_customer, dim_date, dim_country, dim_category_metrics
SELECT 'fact_sales_lines' AS table_name, count(*) AS row_count, 19 AS column_count
FROM fact_sales_lines
UNION ALL SELECT 'fact_return_lines', count(*), 19 FROM fact_return_lines
UNION ALL SELECT 'fact_service_lines', count(*), 19 FROM fact_service_lines
UNION ALL SELECT 'fact_daily_summary', count(*), 17 FROM fact_daily_summary
UNION ALL SELECT 'dim_product', count(*), 8 FROM dim_product
UNION ALL SELECT 'dim_customer', count(*), 15 FROM dim_customer
UNION ALL SELECT 'dim_date', count(*), 9 FROM dim_date
UNION ALL SELECT 'dim_country', count(*), 3 FROM dim_country
UNION ALL SELECT 'dim_category_metrics', count(*), 5 FROM dim_category_metrics
