-- The rows of all eight slices, each under the name of its slice.
-- uses: duplicate_rows, business_duplicate_rows, return_candidates, bad_debt_candidates
-- uses: service_code_candidates, zero_price_rows, anonymous_transactions, missing_description_rows
SELECT 'duplicate_rows' AS slice_name, * FROM duplicate_rows
UNION ALL SELECT 'business_duplicate_rows', * FROM business_duplicate_rows
UNION ALL SELECT 'return_candidates', * FROM return_candidates
UNION ALL SELECT 'bad_debt_candidates', * FROM bad_debt_candidates
UNION ALL SELECT 'service_code_candidates', * FROM service_code_candidates
UNION ALL SELECT 'zero_price_rows', * FROM zero_price_rows
UNION ALL SELECT 'anonymous_transactions', * FROM anonymous_transactions
UNION ALL SELECT 'missing_description_rows', * FROM missing_description_rows
