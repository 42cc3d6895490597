-- Every raw line with its clean values, its rule flags and the type they give it.
-- DuckDB upper-cases the sharp s to one letter, so it is spelled out first.
-- uses: raw_lines
WITH squeezed AS (
  SELECT *,
         trim(regexp_replace(COLUMNS('^(invoice|stock_code|description|country|channel)$'),
                             '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), ' ') AS "tidy_\1"
  FROM raw_lines
), cleaned AS (
  SELECT *,
         upper(tidy_invoice) AS invoice_norm,
         upper(replace(tidy_stock_code, 'ß', 'SS')) AS stock_code_norm,
         upper(replace(tidy_description, 'ß', 'SS')) AS description_norm,
         CASE upper(tidy_country)
           WHEN 'EIRE' THEN 'Ireland'
           WHEN 'USA' THEN 'United States'
           WHEN 'RSA' THEN 'South Africa'
           WHEN 'UNSPECIFIED' THEN 'Unknown'
           WHEN 'EUROPEAN COMMUNITY' THEN 'European Community / Other'
           ELSE tidy_country
         END AS country_norm,
         coalesce(lower(tidy_channel), 'unknown') AS channel_norm,
         coalesce(customer_id::BIGINT::VARCHAR, 'ANONYMOUS') AS customer_id_norm,
         quantity * price AS line_amount,
         invoice_date::DATE AS invoice_day
  FROM squeezed
), flagged AS (
  SELECT *,
         coalesce(description_norm, '') IN (
           '', '?', 'ADJUSTMENT', 'AMAZON', 'AMENDMENT', 'BROKEN', 'CHECK', 'CHECKED', 'DAMAGED',
           'DAMAGES', 'DOTCOM', 'FAULTY', 'FOUND', 'LOST', 'LOST?', 'MIA', 'MISSING', 'SHORT',
           'SMASHED', 'SOLD AS SET ON DOTCOM', 'TEMP ADJUSTMENT', 'THROWN AWAY', 'UPDATE',
           'WEBSITE FIXED', 'WET') AS is_description_placeholder,
         customer_id IS NULL AS is_anonymous_customer,
         (quantity < 0 OR starts_with(invoice_norm, 'C')) IS TRUE AS is_return_candidate,
         (starts_with(invoice_norm, 'A') OR price < 0 OR stock_code_norm = 'B') IS TRUE
           AS is_bad_debt,
         (stock_code_norm IN ('POST', 'DOT')) IS TRUE AS is_shipping,
         (stock_code_norm = 'D') IS TRUE AS is_discount,
         (stock_code_norm IN ('M', 'ADJUST', 'S')) IS TRUE AS is_manual_adjustment,
         (stock_code_norm IN ('AMAZONFEE', 'CRUK', 'BANK CHARGES')) IS TRUE AS is_commission_fee,
         (stock_code_norm = 'GIFT' OR starts_with(stock_code_norm, 'GIFT_')) IS TRUE
           AS is_gift_voucher,
         (stock_code_norm IN ('TEST001', 'TEST002')) IS TRUE AS is_test
  FROM cleaned
)
SELECT *,
       CASE WHEN is_bad_debt THEN 'bad_debt'
            WHEN is_shipping THEN 'shipping'
            WHEN is_discount THEN 'discount'
            WHEN is_commission_fee THEN 'commission_fee'
            WHEN is_manual_adjustment THEN 'manual_adjustment'
            WHEN is_gift_voucher THEN 'gift_voucher'
            WHEN is_test THEN 'test'
            WHEN is_return_candidate THEN 'return'
            WHEN quantity > 0 AND price > 0 AND stock_code IS NOT NULL THEN 'sale'
            ELSE 'unknown'
       END AS original_type,
       line_amount::DECIMAL(28, 6) AS exact_amount,
       (round_even(line_amount * 100, 0) / 100)::DECIMAL(28, 2) AS booked_amount
FROM flagged
