-- Articles in each of ten ranges of equal article_id width.
WITH span AS (SELECT min(article_id)::HUGEINT AS low, max(article_id)::HUGEINT AS high FROM articles)
SELECT CAST((article_id - low) * 10 // (high - low + 1) AS INTEGER) AS id_range,
       count(*) AS n_articles, min(article_id) AS first_id, max(article_id) AS last_id
FROM articles, span
GROUP BY 1
