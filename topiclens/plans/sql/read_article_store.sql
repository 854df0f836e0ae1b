-- Every stored article unchanged.
SELECT article_id, app_id, title, subcontent, content, keywords, created_at FROM articles
