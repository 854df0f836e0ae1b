-- Brute-force five nearest older articles per article published since October 2025.
WITH t AS (
  SELECT line, regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM (SELECT DISTINCT line FROM mixture_lines)
), m AS (
  SELECT line, regexp_full_match(s, '\(([^,\s]*),\[([^\s\]]*)\]\)') AS shaped,
         regexp_extract(s, '^\(([^,\s]*),\[([^\s\]]*)\]\)$', 1) AS head,
         string_split(regexp_extract(s, '^\(([^,\s]*),\[([^\s\]]*)\]\)$', 2), ',') AS raw
  FROM t
), c AS (
  SELECT line, raw,
         CASE WHEN shaped AND regexp_full_match(head, '[0-9]{1,19}') THEN try_cast(head AS BIGINT) END AS doc_id,
         list_bool_and(list_transform(raw, lambda x: regexp_full_match(x, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))) AS all_dec,
         list_transform(raw, lambda x: try_cast(x AS DOUBLE)) AS vals
  FROM m
), checked AS (
  SELECT line, doc_id, vals,
         CASE WHEN doc_id IS NULL OR NOT all_dec THEN 'malformed'
              WHEN len(raw) <> 20 THEN 'wrong_length'
              WHEN NOT list_bool_and(list_transform(vals, lambda x: x >= 0 AND NOT isnan(x) AND NOT isinf(x))) THEN 'out_of_range'
         END AS reason
  FROM c
), per_id AS (
  SELECT doc_id, count(DISTINCT vals) AS n, any_value(vals) AS theta FROM checked WHERE reason IS NULL GROUP BY doc_id
), mix AS (
  SELECT doc_id, theta FROM per_id WHERE n = 1
), pts AS (
  SELECT doc_id AS id, list_transform(theta, lambda x: CAST(trunc(x * 100000) AS BIGINT)) AS vec
  FROM mix WHERE list_bool_or(list_transform(theta, lambda x: x <> 0))
), dated AS (
  SELECT id, vec, created_at >= TIMESTAMP '2025-10-01' AS fresh
  FROM pts JOIN articles ON article_id = id WHERE created_at IS NOT NULL
), pairs AS (
  SELECT q.id AS query_id, p.id AS doc_id, CAST(list_sum(list_transform(generate_series(1, len(q.vec)), lambda i: (q.vec[i] - p.vec[i]) * (q.vec[i] - p.vec[i]))) AS BIGINT) AS d2
  FROM dated q, dated p WHERE q.fresh AND NOT p.fresh
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY d2, doc_id) AS INTEGER) AS rank, doc_id, d2
FROM pairs QUALIFY rank <= 5
