-- uses: raw_lines
SELECT DISTINCT * EXCLUDE (source_row) FROM raw_lines WHERE rnd IS NOT TRUE
