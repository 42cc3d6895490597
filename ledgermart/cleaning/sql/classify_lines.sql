-- uses: typed_lines
SELECT source_row, original_type AS line_type,
       original_type NOT IN ('sale', 'return') AS is_service_line
FROM typed_lines
