-- The first copy of each unquarantined line, numbered before copies are dropped.
-- uses: counted_lines
SELECT *, row_number() OVER (ORDER BY source_row) AS raw_record_id
FROM counted_lines
WHERE rnd IS NOT TRUE
QUALIFY source_row = first_copy
