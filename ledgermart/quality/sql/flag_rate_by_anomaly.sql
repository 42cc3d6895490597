-- uses: counted_lines
WITH anomalies AS (
  SELECT unnest(['zero_price', 'negative_price', 'missing_description', 'unknown_type',
                 'exact_duplicate', 'anonymous', 'baseline']) AS anomaly,
         unnest(range(7)) AS place
), members AS (
  SELECT source_row, rnd, unnest(range(7)) AS place,
         unnest([price = 0, price < 0, description IS NULL, original_type = 'unknown',
                 copies > 1, customer_id IS NULL, true]) AS is_member
  FROM counted_lines
)
SELECT anomaly, count(source_row) AS total, count(*) FILTER (rnd) AS rnd_true,
       rnd_true / nullif(count(rnd), 0) AS rnd_share
FROM anomalies
LEFT JOIN (SELECT * FROM members WHERE is_member) USING (place)
GROUP BY anomaly
