-- Subject by class with a leading margin row and the fake share.
WITH s AS (
  SELECT subject, count(*) FILTER (WHERE label = 0) AS real, count(*) FILTER (WHERE label = 1) AS fake, 0 AS m
  FROM news_articles WHERE subject IS NOT NULL GROUP BY subject
  UNION ALL
  SELECT 'All', count(*) FILTER (WHERE label = 0), count(*) FILTER (WHERE label = 1), 1
  FROM news_articles WHERE subject IS NOT NULL)
SELECT subject, real::BIGINT AS real, fake::BIGINT AS fake, (real + fake)::BIGINT AS total,
       round_even(100.0 * fake / (real + fake), 1) AS pct_fake,
       row_number() OVER (ORDER BY m DESC, real + fake DESC, subject)::INTEGER AS place
FROM s
