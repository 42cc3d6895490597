-- uses: typed_lines over delivered_once as delivered
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (rnd) AS flagged, count(*) FILTER (customer_id IS NULL) AS anonymous,
       count(*) FILTER (price = 0) AS zero_price,
       count(*) FILTER (description IS NULL) AS missing_description,
       count(*) FILTER (original_type = 'unknown') AS unknown_type,
       count(*) FILTER (received_at::DATE - invoice_day > 7) AS late
FROM (SELECT delivery_row, received_at FROM delivered_lines)
JOIN delivered ON delivery_row = source_row
GROUP BY hour_start
