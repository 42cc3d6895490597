-- uses: named_lines
SELECT source_row, invoice, stock_code, description, quantity, invoice_date, price, customer_id,
       country, channel, rnd, raw_record_id, stock_code_norm, description_norm, country_norm,
       channel_norm, customer_id_norm, line_amount, is_description_placeholder,
       false AS is_duplicate, source_row > first_kept_business_copy AS is_business_duplicate,
       is_anonymous_customer, is_return_candidate, is_bad_debt, is_shipping, is_discount,
       is_manual_adjustment, is_commission_fee, is_gift_voucher, is_test, line_type,
       is_service_line, product_name_canonical
FROM named_lines
