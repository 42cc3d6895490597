-- uses: fact_lines
SELECT * FROM fact_lines WHERE is_service_line
