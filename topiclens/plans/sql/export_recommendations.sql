-- One Base64 JSON result per stored article with keywords or neighbours.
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
), tt AS (
  SELECT topic_id, CAST(pos AS INTEGER) AS rank,
         regexp_extract(pair, '^(.*),[^,]*$', 1) AS term,
         try_cast(regexp_extract(pair, ',([^,]*)$', 1) AS DOUBLE) AS weight
  FROM (SELECT topic_id,
               unnest(string_split_regex(regexp_replace(regexp_replace(terms, '^\(', ''), '\)$', ''), '\),\(')) AS pair,
               unnest(generate_series(1, len(string_split_regex(regexp_replace(regexp_replace(terms, '^\(', ''), '\)$', ''), '\),\(')))) AS pos
        FROM lda_topics WHERE terms IS NOT NULL)
), cand AS (
  SELECT top.doc_id, a.app_id, top.topic_id, tt.term, top.share * tt.weight AS score
  FROM top JOIN (SELECT article_id AS doc_id, app_id FROM articles) a USING (doc_id) JOIN tt USING (topic_id)
), kept AS (
  SELECT * FROM cand c
  WHERE NOT EXISTS (SELECT 1 FROM blocked_terms b WHERE b.term IS NOT NULL AND b.app_id = c.app_id AND b.term = c.term)
), kw AS (
  SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, term, topic_id) AS rank, term
  FROM kept QUALIFY rank <= 10
), pts AS (
  SELECT doc_id AS id, list_transform(theta, lambda x: CAST(trunc(x * 100000) AS BIGINT)) AS vec
  FROM mix WHERE list_bool_or(list_transform(theta, lambda x: x <> 0))
), rel AS (
  SELECT q.id AS doc_id, p.id AS nb,
         row_number() OVER (PARTITION BY q.id ORDER BY
           CAST(list_sum(list_transform(generate_series(1, len(q.vec)), lambda i: (q.vec[i] - p.vec[i]) * (q.vec[i] - p.vec[i]))) AS BIGINT),
           p.id) AS rank
  FROM pts q, pts p QUALIFY rank <= 5
), joined AS (
  SELECT a.article_id, a.app_id,
         (SELECT string_agg(term, ',' ORDER BY rank) FROM kw WHERE kw.doc_id = a.article_id) AS keywords,
         (SELECT string_agg(CAST(nb AS VARCHAR), ',' ORDER BY rank) FROM rel WHERE rel.doc_id = a.article_id) AS related_arts
  FROM articles a
  WHERE a.article_id IN (SELECT doc_id FROM kw) OR a.article_id IN (SELECT doc_id FROM rel)
)
SELECT article_id, app_id, keywords, related_arts,
       to_base64(encode('{"articleid":' || CAST(article_id AS VARCHAR) || ',"appid":' || CAST(app_id AS VARCHAR)
         || coalesce(',"keywords":' || CAST(to_json(keywords) AS VARCHAR), '')
         || coalesce(',"related_arts":' || CAST(to_json(related_arts) AS VARCHAR), '') || '}')) AS message
FROM joined
