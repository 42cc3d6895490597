-- uses: raw_lines
SELECT * FROM raw_lines WHERE quantity < 0 OR left(invoice, 1) IN ('C', 'c')
