-- uses: settled_lines
WITH sales AS (
  SELECT stock_code_norm, date_trunc('month', invoice_day)::DATE AS month, price
  FROM settled_lines
  WHERE line_type = 'sale' AND invoice_day IS NOT NULL
), usual AS (
  SELECT * FROM sales GROUP BY stock_code_norm, month, price
  QUALIFY row_number() OVER (PARTITION BY stock_code_norm, month ORDER BY count(*) DESC, price) = 1
), changes AS (
  SELECT *, lag(price) OVER (PARTITION BY stock_code_norm ORDER BY month) AS previous_price
  FROM usual
  QUALIFY price IS DISTINCT FROM previous_price
), periods AS (
  SELECT stock_code_norm, month AS valid_from,
         lead(month) OVER (PARTITION BY stock_code_norm ORDER BY month) AS valid_to,
         price AS usual_price, previous_price
  FROM changes
)
SELECT periods.*, count(*) AS line_count, count(*) FILTER (price = usual_price) AS lines_at_price
FROM periods
JOIN sales ON sales.stock_code_norm = periods.stock_code_norm
          AND month >= valid_from AND (month < valid_to) IS NOT FALSE
GROUP BY ALL
