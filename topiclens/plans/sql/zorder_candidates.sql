-- The 10 positions on each side of every point, the longer side making up a short one.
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
  SELECT doc_id, list_transform(theta, lambda x: CAST(trunc(x * 100000) AS BIGINT)) AS vec
  FROM mix WHERE list_bool_or(list_transform(theta, lambda x: x <> 0))
), w AS (
  SELECT CASE WHEN max(list_max(vec)) > 0 THEN length(bin(CAST(max(list_max(vec)) AS BIGINT))) ELSE 1 END AS w FROM pts
), keyed AS (
  SELECT doc_id, array_to_string(flatten(list_transform(range(w.w - 1, -1, -1),
           lambda b: list_transform(vec, lambda x: CAST((x >> b) & 1 AS VARCHAR)))), '') AS zkey
  FROM pts, w
), positioned AS (
  SELECT doc_id, zkey, row_number() OVER (ORDER BY zkey, doc_id) - 1 AS position FROM keyed
), n AS (SELECT count(*) AS n FROM positioned), win AS (
  SELECT p.doc_id AS query_id, p.position AS pos,
         greatest(0, least(p.position - 10, n.n - 1 - 20)) AS lo
  FROM positioned p, n
)
SELECT w.query_id, c.doc_id, c.position - w.pos AS "offset"
FROM win w JOIN positioned c ON c.position BETWEEN w.lo AND w.lo + 20 AND c.position <> w.pos
