-- Row count and nulls per column of the raw articles.
SELECT column_name, rows::BIGINT AS rows, nulls::BIGINT AS nulls FROM (
  SELECT 'article_id' AS column_name, count(*) AS rows, count(*) - count(article_id) AS nulls FROM news_articles
  UNION ALL SELECT 'title', count(*), count(*) - count(title) FROM news_articles
  UNION ALL SELECT 'text', count(*), count(*) - count(text) FROM news_articles
  UNION ALL SELECT 'subject', count(*), count(*) - count(subject) FROM news_articles
  UNION ALL SELECT 'date', count(*), count(*) - count(date) FROM news_articles
  UNION ALL SELECT 'label', count(*), count(*) - count(label) FROM news_articles)
