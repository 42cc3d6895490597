-- uses: fact_lines
WITH formatted AS (
  SELECT * REPLACE (
    unit_price::DECIMAL(28, 2) AS unit_price,
    line_amount::DECIMAL(28, 2) AS line_amount,
    invoice_total::DECIMAL(28, 2) AS invoice_total,
    is_service_line::INT AS is_service_line,
    is_anonymous_customer::INT AS is_anonymous_customer,
    is_uk::INT AS is_uk)
  FROM fact_lines
)
SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM formatted
