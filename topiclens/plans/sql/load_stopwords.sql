-- Distinct stopwords: lines trimmed of Unicode white space, blanks dropped.
SELECT DISTINCT term
FROM (SELECT regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS term FROM stopword_lines)
WHERE term <> ''
