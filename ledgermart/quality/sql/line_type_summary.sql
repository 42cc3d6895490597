-- uses: settled_lines
SELECT line_type, count(*) AS row_count, coalesce(sum(exact_amount), 0)::DOUBLE AS line_amount_sum,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_sum
FROM settled_lines
GROUP BY line_type
