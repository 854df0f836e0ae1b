-- Distinct trimmed lexicon terms with their largest frequency.
SELECT term, max(freq) AS freq
FROM (SELECT regexp_replace(term, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS term, freq FROM lexicon)
WHERE term <> ''
GROUP BY term
