-- The 100,000 most frequent terms with dense 0-based ids.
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
), sw AS (
  SELECT list(DISTINCT term) AS words
  FROM (SELECT regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS term FROM stopword_lines)
  WHERE term <> ''
), docs AS (
  SELECT CAST(head AS BIGINT) AS doc_id,
         list_filter(list_filter(string_split(body, ' '), lambda x: x <> ''),
                     lambda t: length(t) >= 2 AND NOT list_contains(sw.words, t)) AS tokens
  FROM r, sw WHERE reason IS NULL
), tf AS (
  SELECT term, count(*) AS tf FROM (SELECT unnest(tokens) AS term FROM docs) GROUP BY term
), vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_id, term, tf
  FROM tf QUALIFY term_id < 100000
)
SELECT term_id, term, tf FROM vocab
