-- uses: customer_activity, customer_metrics, customer_tiers, customer_primary_country
SELECT customer_metrics.* EXCLUDE (has_returns), false AS is_anonymous_customer, customer_tier,
       primary_country, is_uk_customer, has_returns
FROM customer_metrics
JOIN customer_tiers USING (customer_id)
JOIN customer_primary_country USING (customer_id)
UNION ALL
SELECT 'ANONYMOUS', 'unknown', min(first_invoice_date), min(last_invoice_date),
       coalesce(min(invoice_count), 0), coalesce(min(country_count), 0), coalesce(min(revenue), 0),
       coalesce(min(total_quantity), 0), coalesce(min(order_count), 0),
       coalesce(min(round_even(revenue / greatest(order_count, 1) * 100, 0) / 100), 0),
       true, 'Anonymous', 'UNKNOWN', 0, coalesce(min(has_returns), 0)
FROM customer_activity
WHERE customer_id = 'ANONYMOUS'
