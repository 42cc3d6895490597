-- Every typed line with the size and the first row of its groups of copies.
-- uses: typed_lines
SELECT *,
       count(*) OVER exact AS copies,
       min(source_row) OVER exact AS first_copy,
       count(*) OVER business AS business_copies,
       min(source_row) OVER business AS first_business_copy,
       min(source_row) FILTER (rnd IS NOT TRUE) OVER business AS first_kept_business_copy
FROM typed_lines
WINDOW business AS (PARTITION BY invoice, stock_code, description, quantity, invoice_date, price,
                                 customer_id, country, channel),
       exact AS (PARTITION BY invoice, stock_code, description, quantity, invoice_date, price,
                              customer_id, country, channel, rnd)
