-- uses: raw_lines
WITH present AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM raw_lines)
  ON COLUMNS(* EXCLUDE (source_row)) INTO NAME column_name VALUE filled
)
SELECT column_name, source_row - filled AS missing_count,
       round_even(missing_count / nullif(source_row, 0) * 1e6, 0) / 1e6 AS missing_pct
FROM present
