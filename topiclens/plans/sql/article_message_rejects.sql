-- Every distinct message not appended, with the first reason that applies.
WITH m AS (
  SELECT * FROM article_messages QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1
), d AS (
  SELECT *,
         CASE WHEN payload IS NOT NULL
               AND regexp_full_match(payload, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
              THEN try(from_base64(payload)) END AS raw
  FROM m
), u AS (
  SELECT *, try(decode(raw)) AS txt FROM d
), j AS (
  SELECT *,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS doc
  FROM u
), f AS (
  SELECT *,
         CASE WHEN json_type(doc, '$.articleid') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract_string(doc, '$.articleid') AS BIGINT) END AS aid,
         CASE WHEN json_type(doc, '$.appid') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract_string(doc, '$.appid') AS INTEGER) END AS app,
         coalesce(json_type(doc, '$.title'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(doc, '$.subcontent'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(doc, '$.content'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(doc, '$.keywords'), 'NULL') IN ('VARCHAR', 'NULL') AS texts_ok
  FROM j
), r AS (
  SELECT msg_id, received_at, route, aid AS article_id, app AS app_id,
         json_extract_string(doc, '$.title') AS title, json_extract_string(doc, '$.subcontent') AS subcontent,
         json_extract_string(doc, '$.content') AS content, json_extract_string(doc, '$.keywords') AS keywords,
         CASE WHEN payload IS NULL THEN 'null_payload'
              WHEN raw IS NULL THEN 'bad_base64'
              WHEN txt IS NULL THEN 'bad_utf8'
              WHEN doc IS NULL THEN 'bad_json'
              WHEN aid IS NULL OR app IS NULL OR NOT texts_ok THEN 'bad_field'
         END AS reason
  FROM f
), acc AS (
  SELECT r.*, article_id IN (SELECT article_id FROM articles) AS known FROM r WHERE reason IS NULL
), ranked AS (
  SELECT *, CASE WHEN NOT known THEN row_number() OVER (PARTITION BY article_id, known ORDER BY received_at, msg_id) END AS nth
  FROM acc
)
SELECT msg_id, received_at, reason, CAST(NULL AS BIGINT) AS article_id FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT msg_id, received_at, CASE WHEN known THEN 'known_id' ELSE 'repeated_id' END, article_id
FROM ranked WHERE known OR nth > 1
