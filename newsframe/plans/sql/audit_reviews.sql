-- Reviews that no longer fit their article, counted by article, model and issue.
WITH reviews AS (SELECT DISTINCT * FROM error_reviews),
named AS (SELECT news_id, model, count(DISTINCT regexp_replace(coalesce(category, ''), '^\s+|\s+$', '', 'g')) > 1 AS differ
  FROM reviews GROUP BY ALL),
joined AS (SELECT r.*, n.differ, a.article_id, a.label, a.title AS article_title, left(coalesce(a.text, ''), 300) AS start
  FROM reviews r JOIN named n USING (news_id, model) LEFT JOIN news_articles a ON a.article_id = r.news_id),
issues AS (
  SELECT news_id, model, 'no_article' AS issue FROM joined WHERE article_id IS NULL
  UNION ALL SELECT news_id, model, 'label_changed' FROM joined
    WHERE article_id IS NOT NULL AND true_label IS DISTINCT FROM label
  UNION ALL SELECT news_id, model, 'text_changed' FROM joined
    WHERE article_id IS NOT NULL AND (title IS DISTINCT FROM article_title OR text_fragment IS DISTINCT FROM start)
  UNION ALL SELECT news_id, model, 'wrong_type' FROM joined
    WHERE NOT coalesce((upper(error_type), true_label, prediction) IN (('FP', 0, 1), ('FN', 1, 0)), false)
  UNION ALL SELECT news_id, model, 'two_categories' FROM joined WHERE differ)
SELECT news_id, model, issue, count(*)::BIGINT AS reviews FROM issues GROUP BY ALL
