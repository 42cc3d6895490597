-- uses: raw_lines, settled_lines, raw_processed_reconciliation
SELECT 'raw_row_count' AS entry, count(*) AS value FROM raw_lines
UNION ALL SELECT 'rnd_filtered_count', count(*) FROM raw_lines WHERE rnd
UNION ALL SELECT 'deduped_row_count', count(*) FROM settled_lines
UNION ALL
SELECT 'cancelled_sale_rows', count(*) FROM settled_lines WHERE line_type = 'cancelled_sale'
UNION ALL
SELECT 'line_type_counts.' || line_type, count(*) FROM settled_lines GROUP BY line_type
UNION ALL
SELECT 'fact_row_counts.' || stage, row_count
FROM raw_processed_reconciliation WHERE starts_with(stage, 'fact_')
