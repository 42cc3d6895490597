-- The export followed by the deliveries, numbered anew in that order.
-- uses: raw_lines, delivered_once
WITH sourced AS (
  SELECT 'export' AS origin, NULL::INT AS batch_no, * FROM raw_lines
  UNION ALL
  SELECT 'delivery', batch_no, delivered_once.*
  FROM delivered_once
  JOIN (SELECT DISTINCT delivery_row, batch_no FROM delivered_lines) ON source_row = delivery_row
)
SELECT * EXCLUDE (source_row), sourced.source_row AS row_id,
       row_number() OVER (ORDER BY batch_no NULLS FIRST, sourced.source_row) AS source_row
FROM sourced
