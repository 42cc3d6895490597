-- uses: raw_lines
SELECT count(*) FILTER (is_credit) AS c_invoice_rows,
       count(*) FILTER (quantity < 0) AS negative_quantity_rows,
       count(*) FILTER (quantity < 0 AND NOT is_credit) AS negative_without_c_rows,
       count(*) FILTER (quantity > 0 AND is_credit) AS c_with_positive_rows
FROM (SELECT quantity, (left(invoice, 1) IN ('C', 'c')) IS TRUE AS is_credit FROM raw_lines)
