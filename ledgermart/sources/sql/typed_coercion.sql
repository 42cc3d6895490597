WITH present AS (
  SELECT source_row,
         CASE WHEN COLUMNS(* EXCLUDE (source_row))
                   NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
              THEN COLUMNS(* EXCLUDE (source_row)) END
  FROM sheet_rows
), parsed AS (
  SELECT *,
         list_transform([quantity, price, customer_id], lambda cell:
           CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(cell AS DOUBLE))
                THEN try_cast(cell AS DOUBLE) END) AS numbers,
         CASE WHEN regexp_full_match(
                     invoice_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                   AND NOT starts_with(invoice_date, '0000')
              THEN try_cast(invoice_date AS TIMESTAMP) END AS moment,
         CASE WHEN rnd IN ('True', 'true') THEN true
              WHEN rnd IN ('False', 'false') THEN false END AS flag
  FROM present
), checked AS (
  SELECT *,
         list_transform(numbers, lambda number:
           number <> floor(number) OR try_cast(number AS BIGINT) IS NULL AND number IS NOT NULL)
           AS broken
  FROM parsed
)
SELECT source_row, invoice, stock_code, description,
       CASE WHEN NOT broken[1] THEN try_cast(numbers[1] AS BIGINT) END AS quantity,
       moment AS invoice_date, numbers[2] AS price,
       CASE WHEN NOT broken[3] THEN numbers[3] END AS customer_id, country, channel, flag AS rnd,
       CASE WHEN broken[1] THEN 'quantity'
            WHEN checked.invoice_date IS NOT NULL AND moment IS NULL THEN 'invoice_date'
            WHEN broken[3] THEN 'customer_id'
            WHEN checked.rnd IS NOT NULL AND flag IS NULL THEN 'rnd' END AS rejected_for
FROM checked
