-- Plain text of every article with non-null content.
WITH src AS (SELECT article_id AS doc_id, app_id, content AS html FROM articles WHERE content IS NOT NULL), s1 AS (
  SELECT *, regexp_replace(regexp_replace(html, '\\[rn]', '', 'g'), '\\', '', 'g') AS t1 FROM src
), s2 AS (
  SELECT *, regexp_replace(
           regexp_replace(t1, '(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)|<style\b.*?(?:</style\s*>|\z)', '', 'g'),
           '<[A-Za-z/!][^>]*>', ' ', 'g') AS t2
  FROM s1
), s3 AS (
  SELECT *, string_split(
           replace(replace(replace(replace(replace(replace(replace(t2, '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'),
                   '&quot;', '"'), '&#39;', ''''), '&middot;', '·'), '&copy;', '©'), '&#') AS parts
  FROM s2
), s4 AS (
  SELECT *, parts[1] || array_to_string(list_transform(parts[2:], lambda p:
           CASE
             WHEN regexp_matches(p, '^[0-9]{1,7};')
                  AND CAST(regexp_extract(p, '^([0-9]{1,7});', 1) AS BIGINT) BETWEEN 1 AND 1114111
                  AND CAST(regexp_extract(p, '^([0-9]{1,7});', 1) AS BIGINT) NOT BETWEEN 55296 AND 57343
               THEN chr(CAST(regexp_extract(p, '^([0-9]{1,7});', 1) AS INTEGER))
                    || substr(p, length(regexp_extract(p, '^([0-9]{1,7});', 1)) + 2)
             WHEN regexp_matches(p, '^[xX][0-9a-fA-F]{1,6};')
                  AND CAST(('0x' || regexp_extract(p, '^[xX]([0-9a-fA-F]{1,6});', 1)) AS BIGINT) BETWEEN 1 AND 1114111
                  AND CAST(('0x' || regexp_extract(p, '^[xX]([0-9a-fA-F]{1,6});', 1)) AS BIGINT) NOT BETWEEN 55296 AND 57343
               THEN chr(CAST(('0x' || regexp_extract(p, '^[xX]([0-9a-fA-F]{1,6});', 1)) AS INTEGER))
                    || substr(p, length(regexp_extract(p, '^[xX]([0-9a-fA-F]{1,6});', 1)) + 3)
             ELSE '&#' || p
           END), '') AS decoded
  FROM s3
)
SELECT doc_id, app_id, trim(regexp_replace(replace(decoded, '&amp;', '&'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS text FROM s4
