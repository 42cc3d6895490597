-- The days on which each identified customer bought, with the amount.
-- uses: settled_lines
SELECT customer_id_norm AS customer_id, invoice_day, sum(booked_amount) AS amount
FROM settled_lines
WHERE line_type = 'sale' AND invoice_day IS NOT NULL AND NOT is_anonymous_customer
GROUP BY customer_id_norm, invoice_day
