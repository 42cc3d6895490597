-- uses: typed_lines, settled_lines
WITH fates AS (
  SELECT strftime(invoice_day, '%Y-%m') AS year_month,
         CASE WHEN rnd THEN 'quarantined' ELSE coalesce(line_type, 'duplicate') END AS fate,
         count(*) AS row_count, coalesce(sum(exact_amount), 0) AS exact_sum
  FROM typed_lines
  LEFT JOIN (SELECT source_row, line_type FROM settled_lines) USING (source_row)
  GROUP BY ALL
)
SELECT year_month, fate, row_count, exact_sum::DOUBLE AS amount,
       (sum(exact_sum) OVER (PARTITION BY year_month))::DOUBLE AS raw_month_amount
FROM fates
