-- For vectors of one dimension, 64 at most.
WITH codes AS (
    SELECT DISTINCT vec_id, array_to_string([IF(value > 0, '1', '0') FOR value IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) > 0
        AND len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
), pairs AS (
    SELECT query.vec_id AS query_id, item.vec_id AS neighbor_id, bit_count(xor(query.code, item.code))::INT AS distance
    FROM codes query, codes item
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT AS rank, neighbor_id, distance
FROM pairs
QUALIFY rank <= 10
