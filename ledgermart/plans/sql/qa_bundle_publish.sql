-- uses: raw_profile, raw_missingness, sliced_lines, stock_description_issues, text_noise_summary
-- uses: country_normalization, extreme_rows, last_month_summary, line_type_summary
-- uses: raw_processed_reconciliation, quarantine_split
WITH counts AS (
  SELECT 1 AS ordinal, 'raw_profile' AS table_name, count(*) AS row_count FROM raw_profile
  UNION ALL SELECT 2, 'raw_missingness', count(*) FROM raw_missingness
  UNION ALL SELECT 3, 'duplicate_rows', count(*) FROM duplicate_rows
  UNION ALL SELECT 4, 'business_duplicate_rows', count(*) FROM business_duplicate_rows
  UNION ALL SELECT 5, 'return_candidates', count(*) FROM return_candidates
  UNION ALL SELECT 6, 'bad_debt_candidates', count(*) FROM bad_debt_candidates
  UNION ALL SELECT 7, 'service_code_candidates', count(*) FROM service_code_candidates
  UNION ALL SELECT 8, 'zero_price_rows', count(*) FROM zero_price_rows
  UNION ALL SELECT 9, 'anonymous_transactions', count(*) FROM anonymous_transactions
  UNION ALL SELECT 10, 'missing_description_rows', count(*) FROM missing_description_rows
  UNION ALL SELECT 11, 'stock_description_issues', count(*) FROM stock_description_issues
  UNION ALL SELECT 12, 'text_noise_summary', count(*) FROM text_noise_summary
  UNION ALL SELECT 13, 'country_normalization', count(*) FROM country_normalization
  UNION ALL SELECT 14, 'extreme_rows', count(*) FROM extreme_rows
  UNION ALL SELECT 15, 'last_month_summary', count(*) FROM last_month_summary
  UNION ALL SELECT 16, 'line_type_summary', count(*) FROM line_type_summary
  UNION ALL SELECT 17, 'raw_processed_reconciliation', count(*) FROM raw_processed_reconciliation
  UNION ALL SELECT 18, 'rnd_filtered_rows', count(*) FROM quarantine_split
)
SELECT ordinal, table_name, 'data/qa/' || table_name || '.parquet' AS parquet_path,
       'data/qa/' || table_name || '.csv' AS csv_path, row_count
FROM counts
