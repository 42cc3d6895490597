-- The surviving lines with their final type, after same-day cancellations.
-- uses: surviving_lines
WITH legs AS (
  SELECT *,
         count(*) FILTER (original_type = 'sale') OVER same AS sale_legs,
         count(*) FILTER (original_type = 'return') OVER same AS return_legs
  FROM surviving_lines
  WINDOW same AS (PARTITION BY customer_id_norm, invoice_day, stock_code_norm, abs(quantity),
                               abs(booked_amount))
)
SELECT *,
       CASE WHEN customer_id IS NOT NULL AND original_type IN ('sale', 'return')
                 AND sale_legs = return_legs
            THEN 'cancelled_sale' ELSE original_type END AS line_type
FROM legs
