-- uses: settled_lines
SELECT source_row, original_type, customer_id_norm, invoice_day, stock_code_norm,
       abs(quantity) AS abs_quantity, abs(booked_amount)::DOUBLE AS abs_amount,
       sale_legs AS pair_count
FROM settled_lines
WHERE line_type = 'cancelled_sale'
