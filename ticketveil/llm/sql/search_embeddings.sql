-- The ten nearest embeddings of each one whose id is divisible by 100, by comparing it with all others.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS embedding
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
),
measured AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_distance(query.embedding, other.embedding) AS score
    FROM usable AS query
    JOIN usable AS other ON len(other.embedding) = len(query.embedding) AND other.vec_id <> query.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INTEGER AS rank, vec_id, score
FROM measured
QUALIFY rank <= 10
