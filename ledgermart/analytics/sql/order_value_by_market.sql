-- uses: settled_lines
WITH baskets AS (
  SELECT invoice, strftime(invoice_day, '%Y-%m') AS year_month,
         (country_norm = 'United Kingdom') IS TRUE AS is_uk, sum(booked_amount) AS worth,
         count(*) AS lines
  FROM settled_lines
  WHERE line_type = 'sale' AND invoice IS NOT NULL
  GROUP BY ALL
)
SELECT year_month, is_uk, count(*) AS order_count, sum(worth)::DOUBLE / count(*) AS avg_order_value,
       median(worth::DOUBLE) AS median_order_value, max(worth)::DOUBLE AS max_order_value,
       avg(lines) AS avg_lines
FROM baskets
GROUP BY ALL
