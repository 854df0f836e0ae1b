-- Top 500 terms by document frequency over the multilingual documents.
WITH sw AS (
  SELECT DISTINCT term FROM (SELECT regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS term FROM stopword_lines) WHERE term <> ''
), toks AS (
  SELECT doc_id, list_distinct(list_filter(
           regexp_split_to_array(lower(regexp_replace(text, '[\p{P}\p{S}]', ' ', 'g')), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda x: length(x) >= 2)) AS terms
  FROM documents WHERE text IS NOT NULL
), df AS (
  SELECT term, count(*) AS df FROM (SELECT unnest(terms) AS term FROM toks) GROUP BY term
)
SELECT CAST(row_number() OVER (ORDER BY df DESC, term) AS INTEGER) AS rank, term, df
FROM df
WHERE term NOT IN (SELECT term FROM sw) AND term NOT IN (SELECT term FROM blocked_terms WHERE term IS NOT NULL)
QUALIFY rank <= 500
