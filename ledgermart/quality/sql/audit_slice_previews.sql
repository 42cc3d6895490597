-- uses: raw_lines, sliced_lines
SELECT slice_name, row_number() OVER (PARTITION BY slice_name ORDER BY source_row)::INT AS ordinal,
       * EXCLUDE (slice_name)
FROM (SELECT * FROM sliced_lines UNION ALL SELECT 'raw', * FROM raw_lines)
WHERE slice_name <> 'bad_debt_candidates'
QUALIFY ordinal <= CASE slice_name WHEN 'service_code_candidates' THEN 20 ELSE 5 END
