-- Final lists: each app's latest applied update replaces its whole list.
WITH init AS (
  SELECT DISTINCT app_id, term FROM blocked_terms WHERE term IS NOT NULL AND term <> ''
), latest AS (
  SELECT app_id, terms FROM blocklist_updates WHERE terms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT app_id, term FROM init WHERE app_id NOT IN (SELECT app_id FROM latest)
UNION
SELECT app_id, term FROM (SELECT app_id, unnest(list_filter(string_split(terms, ','), lambda x: x <> '')) AS term FROM latest)
