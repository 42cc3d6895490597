-- uses: known_purchases
WITH gaps AS (
  SELECT *, max(invoice_day) OVER () AS latest,
         invoice_day - lag(invoice_day) OVER (PARTITION BY customer_id ORDER BY invoice_day) AS gap
  FROM known_purchases
)
SELECT customer_id, count(*) AS purchase_days, median(gap::DOUBLE) AS median_gap_days,
       max(gap)::INT AS max_gap_days, min(latest - invoice_day)::INT AS days_since_last
FROM gaps
GROUP BY customer_id
