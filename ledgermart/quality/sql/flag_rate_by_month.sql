-- uses: raw_lines
SELECT strftime(invoice_date, '%Y-%m') AS ym,
       round_even(count(*) FILTER (rnd) / nullif(count(rnd), 0) * 100 * 10, 0) / 10 AS pct_rnd_true
FROM raw_lines
GROUP BY ym
