-- Rejected keyed corpus lines with the first reason that applies.
WITH p AS (
  SELECT line, strpos(line, ',') AS c,
         CASE WHEN strpos(line, ',') > 0 THEN split_part(line, ',', 1) END AS head,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) END AS body
  FROM segmented_lines
), r AS (
  SELECT line, head, body,
         CASE WHEN c = 0 THEN 'no_comma'
              WHEN NOT regexp_full_match(head, '[0-9]{1,19}') OR try_cast(head AS BIGINT) IS NULL THEN 'bad_id'
              WHEN strpos(body, ',') > 0 THEN 'extra_comma'
              WHEN len(list_filter(string_split(body, ' '), lambda x: x <> '')) = 0 THEN 'empty_body'
         END AS reason
  FROM p
)
SELECT line, reason FROM r WHERE reason IS NOT NULL
