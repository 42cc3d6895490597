-- uses: typed_lines over delivered_once as delivered
SELECT source_row AS delivery_row,
       CASE WHEN rnd THEN 'quarantine'
            WHEN original_type = 'sale' THEN 'sales'
            WHEN original_type = 'return' THEN 'returns'
            ELSE 'service' END AS destination,
       original_type AS line_type, stock_code_norm, customer_id_norm, country_norm, channel_norm,
       line_amount
FROM delivered
