-- Top-5 and top-10 term labels per stored topic.
WITH tt AS (
  SELECT topic_id, CAST(pos AS INTEGER) AS rank,
         regexp_extract(pair, '^(.*),[^,]*$', 1) AS term,
         try_cast(regexp_extract(pair, ',([^,]*)$', 1) AS DOUBLE) AS weight
  FROM (SELECT topic_id,
               unnest(string_split_regex(regexp_replace(regexp_replace(terms, '^\(', ''), '\)$', ''), '\),\(')) AS pair,
               unnest(generate_series(1, len(string_split_regex(regexp_replace(regexp_replace(terms, '^\(', ''), '\)$', ''), '\),\(')))) AS pos
        FROM lda_topics WHERE terms IS NOT NULL)
)
SELECT topic_id,
       string_agg(term, ',' ORDER BY rank) FILTER (WHERE rank <= 5) AS label5,
       string_agg(term, ',' ORDER BY rank) FILTER (WHERE rank <= 10) AS label10
FROM tt GROUP BY topic_id
