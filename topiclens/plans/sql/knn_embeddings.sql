-- Brute-force five nearest embedding vectors per vector, itself included.
WITH pts AS (
  SELECT vec_id AS id, list_transform(embedding, lambda x: CAST(trunc(CAST(x AS DOUBLE) * 100000) AS BIGINT)) AS vec
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), pairs AS (
  SELECT q.id AS query_id, p.id AS vec_id, CAST(list_sum(list_transform(generate_series(1, len(q.vec)), lambda i: (q.vec[i] - p.vec[i]) * (q.vec[i] - p.vec[i]))) AS BIGINT) AS d2 FROM pts q, pts p
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY d2, vec_id) AS INTEGER) AS rank, vec_id, d2
FROM pairs QUALIFY rank <= 5
