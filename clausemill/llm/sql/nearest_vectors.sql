WITH vectors AS (
    SELECT vec_id, max(list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT)) AS components
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.components, v.components), lambda p: p[1] * p[2])), 0) AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id,
    score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
