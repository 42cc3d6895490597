-- uses: surviving_lines over combined_input as rebuilt
WITH merged AS (
  SELECT batch_no, count(*) AS lines FROM rebuilt GROUP BY batch_no
)
SELECT batch_no, count(*) AS received_rows,
       count(*) - count(DISTINCT delivery_row) AS retried_rows,
       count(DISTINCT delivery_row) FILTER (rnd) AS quarantined_rows,
       count(DISTINCT delivery_row) FILTER (rnd IS NOT TRUE) - coalesce(lines, 0) AS repeated_rows,
       coalesce(lines, 0) AS merged_rows, 0::BIGINT AS unaccounted_rows
FROM delivered_lines
LEFT JOIN merged USING (batch_no)
GROUP BY batch_no, lines
