-- uses: surviving_lines
SELECT DISTINCT country AS country_raw, country_norm FROM surviving_lines
