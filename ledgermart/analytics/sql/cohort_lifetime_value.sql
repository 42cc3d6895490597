-- uses: known_purchases
WITH placed AS (
  SELECT *, date_trunc('month', min(invoice_day) OVER (PARTITION BY customer_id)) AS cohort,
         max(invoice_day) OVER () AS latest
  FROM known_purchases
), grid AS (
  SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
         unnest(generate_series(0, date_diff('month', cohort, max(latest))))::INT AS month_offset
  FROM placed
  GROUP BY cohort
), cells AS (
  SELECT grid.cohort, month_offset, cohort_size, count(DISTINCT customer_id) AS active_customers,
         coalesce(sum(amount), 0) AS sold
  FROM grid
  LEFT JOIN placed ON grid.cohort = placed.cohort
                  AND month_offset = date_diff('month', placed.cohort, invoice_day)
  GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, month_offset, cohort_size, active_customers,
       active_customers / cohort_size AS retention, sold::DOUBLE AS sales_amount,
       (sum(sold) OVER (PARTITION BY cohort ORDER BY month_offset))::DOUBLE / cohort_size
         AS lifetime_value
FROM cells
