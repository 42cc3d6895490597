-- uses: same_day_cancellations
SELECT DISTINCT * EXCLUDE (source_row, original_type) FROM same_day_cancellations
