-- uses: settled_lines
SELECT back.source_row AS return_row, sale.source_row AS sale_row,
       (back.invoice_day - sale.invoice_day)::INT AS days_to_return,
       CASE WHEN sale.source_row IS NOT NULL
            THEN (back.quantity = -sale.quantity AND back.price = sale.price) IS TRUE
       END AS is_full_reversal
FROM (SELECT * FROM settled_lines WHERE line_type = 'return') AS back
LEFT JOIN (SELECT * FROM settled_lines WHERE line_type = 'sale') AS sale
  ON sale.customer_id = back.customer_id
 AND sale.stock_code_norm = back.stock_code_norm
 AND sale.invoice_day <= back.invoice_day
QUALIFY row_number() OVER (PARTITION BY back.source_row
                           ORDER BY sale.invoice_day DESC, sale.source_row DESC) = 1
