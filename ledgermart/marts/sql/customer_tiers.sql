-- uses: customer_metrics
SELECT customer_id, total_revenue,
       quantile_cont(total_revenue, 0.25) OVER () AS q25,
       quantile_cont(total_revenue, 0.75) OVER () AS q75,
       CASE WHEN total_revenue >= q75 THEN 'Top'
            WHEN total_revenue >= q25 THEN 'Medium' ELSE 'Low' END AS customer_tier
FROM customer_metrics
