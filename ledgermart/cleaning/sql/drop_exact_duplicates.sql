-- uses: surviving_lines
SELECT source_row, raw_record_id, invoice, stock_code, description, quantity, invoice_date, price,
       customer_id, country, channel, rnd
FROM surviving_lines
