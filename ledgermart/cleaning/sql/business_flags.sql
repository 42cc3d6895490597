-- uses: counted_lines
SELECT source_row, source_row > first_copy AS is_duplicate,
       source_row > first_business_copy AS is_business_duplicate,
       is_anonymous_customer, is_return_candidate, is_bad_debt, is_shipping, is_discount,
       is_manual_adjustment, is_commission_fee, is_gift_voucher, is_test
FROM counted_lines
