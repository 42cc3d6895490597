-- uses: named_lines over combined_input as rebuilt
SELECT origin, row_id, invoice, invoice_day, customer_id_norm, stock_code_norm, quantity,
       line_amount, line_type, product_name_canonical
FROM rebuilt
