-- uses: surviving_lines
WITH days AS (
  SELECT unnest(generate_series(min(invoice_day), max(invoice_day), INTERVAL 1 DAY))::DATE AS date,
         max(invoice_day) AS latest
  FROM surviving_lines
)
SELECT date, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
       monthname(date) AS month_name, strftime(date, '%Y-%m') AS year_month,
       date_trunc('month', date)::DATE AS month_start, date = last_day(date) AS is_month_end,
       last_day(date) = last_day(latest) AND latest <> last_day(latest) AS is_last_incomplete_month
FROM days
