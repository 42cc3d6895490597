-- uses: settled_lines
WITH ballots AS (
  SELECT stock_code_norm, description_norm, line_type IN ('sale', 'return') AS is_trade
  FROM settled_lines
  WHERE NOT is_description_placeholder
  QUALIFY is_trade = bool_or(is_trade) OVER (PARTITION BY stock_code_norm)
), winners AS (
  SELECT stock_code_norm, description_norm, is_trade, count(*) AS votes
  FROM ballots
  GROUP BY stock_code_norm, description_norm, is_trade
  QUALIFY row_number() OVER (PARTITION BY stock_code_norm
                             ORDER BY count(*) DESC, description_norm) = 1
)
SELECT stock_code_norm,
       coalesce(description_norm, 'UNKNOWN PRODUCT') AS product_name_canonical,
       CASE is_trade WHEN true THEN 'trade' WHEN false THEN 'fallback' ELSE 'none' END
         AS name_source,
       coalesce(votes, 0) AS vote_count
FROM (SELECT DISTINCT stock_code_norm FROM settled_lines WHERE stock_code_norm IS NOT NULL)
LEFT JOIN winners USING (stock_code_norm)
