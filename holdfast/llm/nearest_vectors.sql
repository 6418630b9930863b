WITH vectors AS (
    SELECT vec_id, [floor(64 * component::DOUBLE) FOR component IN embedding] AS levels
    FROM embeddings
    WHERE len([component FOR component IN embedding IF isfinite(component)]) = len(embedding)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.levels, c.levels)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
QUALIFY rank <= 20
