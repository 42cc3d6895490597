-- uses: dim_customer
-- uses: dim_customer over combined_input as rebuilt
SELECT rebuilt.*, dim_customer.customer_tier AS previous_tier
FROM rebuilt
LEFT JOIN dim_customer USING (customer_id)
