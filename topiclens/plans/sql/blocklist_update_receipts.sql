-- One receipt per update with the app's list size right after it.
WITH init AS (
  SELECT DISTINCT app_id, term FROM blocked_terms WHERE term IS NOT NULL AND term <> ''
), latest AS (
  SELECT app_id, terms FROM blocklist_updates WHERE terms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at DESC, update_id DESC) = 1
), sized AS (
  SELECT update_id, app_id, received_at, CASE WHEN terms IS NULL THEN '0' ELSE '1' END AS detail,
         CASE WHEN terms IS NOT NULL THEN len(list_distinct(list_filter(string_split(terms, ','), lambda x: x <> ''))) END AS sz
  FROM blocklist_updates
), start AS (SELECT app_id, count(*) AS n FROM init GROUP BY app_id)
SELECT update_id, app_id, detail,
       CAST(coalesce(last_value(sz IGNORE NULLS) OVER (PARTITION BY app_id ORDER BY received_at, update_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), start.n, 0) AS INTEGER) AS n_terms
FROM sized LEFT JOIN start USING (app_id)
