-- uses: fact_lines
SELECT * FROM fact_lines WHERE line_type = 'return'
