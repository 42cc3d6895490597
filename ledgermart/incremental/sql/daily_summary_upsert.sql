-- uses: fact_daily_summary
-- uses: fact_daily_summary over combined_input as rebuilt
SELECT rebuilt.*,
       CASE WHEN earlier.product_category IS NULL THEN 'inserted'
            WHEN rebuilt IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS row_status
FROM rebuilt
LEFT JOIN fact_daily_summary AS earlier
  ON rebuilt.invoice_date IS NOT DISTINCT FROM earlier.invoice_date
 AND rebuilt.country_name IS NOT DISTINCT FROM earlier.country_name
 AND rebuilt.channel = earlier.channel
 AND rebuilt.product_category = earlier.product_category
