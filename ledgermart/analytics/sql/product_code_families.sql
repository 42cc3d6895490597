-- uses: settled_lines
WITH RECURSIVE used AS (
  SELECT DISTINCT stock_code_norm AS code, description_norm
  FROM settled_lines
  WHERE line_type IN ('sale', 'return') AND stock_code_norm IS NOT NULL
    AND NOT is_description_placeholder
), reached (code, relative) AS (
  SELECT code, code FROM used
  UNION
  SELECT reached.code, there.code
  FROM reached
  JOIN used AS here ON here.code = reached.relative
  JOIN used AS there USING (description_norm)
)
SELECT code AS stock_code_norm, min(relative) AS family_id, count(*) AS family_size
FROM reached
GROUP BY code
