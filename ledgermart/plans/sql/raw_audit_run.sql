-- uses: typed_lines, sliced_lines
WITH members AS (
  SELECT 'total' AS section, 'all_rows' AS finding, source_row FROM typed_lines
  UNION ALL SELECT 'slice', slice_name, source_row FROM sliced_lines
  UNION ALL SELECT 'line_type', original_type, source_row FROM typed_lines
  UNION ALL SELECT 'total', 'all_rows', NULL
  UNION ALL
  SELECT 'slice',
         unnest(['duplicate_rows', 'business_duplicate_rows', 'return_candidates',
                 'bad_debt_candidates', 'service_code_candidates', 'zero_price_rows',
                 'anonymous_transactions', 'missing_description_rows']),
         NULL
)
SELECT section, finding, count(source_row) AS row_count, count(*) FILTER (rnd) AS flagged_count,
       coalesce(sum(exact_amount), 0)::DOUBLE AS line_amount_sum
FROM members
LEFT JOIN typed_lines USING (source_row)
GROUP BY ALL
