-- Each article's ten largest positive shares, ranked.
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
), top AS (
  SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY share DESC, topic_id) AS INTEGER) AS rank, topic_id, share
  FROM (SELECT doc_id, CAST(i - 1 AS INTEGER) AS topic_id, theta[i] AS share
        FROM (SELECT doc_id, theta, unnest(generate_series(1, len(theta))) AS i FROM mix) WHERE theta[i] > 0)
  QUALIFY rank <= 10
)
SELECT doc_id, rank, topic_id, share FROM top
