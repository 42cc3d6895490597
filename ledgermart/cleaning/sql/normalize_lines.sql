-- uses: typed_lines
SELECT source_row, stock_code_norm, description_norm, country_norm, channel_norm,
       customer_id_norm, line_amount, is_description_placeholder
FROM typed_lines
