WITH signs AS (
    SELECT vec_id, [x > 0 FOR x IN embedding] AS bits FROM embeddings WHERE embedding IS NOT NULL
), compared AS (
    SELECT asked.vec_id AS query_id, signs.vec_id AS neighbour_id,
           len([1 FOR pair IN list_zip(asked.bits, signs.bits) IF pair[1] <> pair[2]]) AS distance
    FROM signs AS asked, signs
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id)::INTEGER AS rank,
       neighbour_id, distance::INTEGER AS distance
FROM compared
QUALIFY rank <= 10
