-- DuckDB's edit distance counts bytes, so code points are removed one by one instead.
-- uses: surviving_lines
WITH texts AS (
  SELECT description_norm AS body, count(*) AS lines,
         list(DISTINCT stock_code_norm) AS codes
  FROM surviving_lines
  WHERE NOT is_description_placeholder
  GROUP BY description_norm
), shortened AS (
  SELECT body, place, md5(left(body, place) || substr(body, place + 2)) AS rest
  FROM (SELECT body, unnest(range(length(body))) AS place FROM texts)
), pairs AS (
  SELECT a.body AS description_a, b.body AS description_b
  FROM shortened AS a JOIN shortened AS b USING (place, rest)
  WHERE a.body < b.body
  UNION
  SELECT least(shortened.body, texts.body), greatest(shortened.body, texts.body)
  FROM shortened JOIN texts ON rest = md5(texts.body)
)
SELECT description_a, description_b, a.lines AS rows_a, b.lines AS rows_b,
       list_has_any(a.codes, b.codes) AS share_code
FROM pairs
JOIN texts AS a ON a.body = description_a
JOIN texts AS b ON b.body = description_b
