-- Share of fake articles per prepared scope and split.
WITH p AS (SELECT *, coalesce(try_strptime(trim(date), '%B %d, %Y'), try_strptime(trim(date), '%d-%b-%y'), try_strptime(trim(date), '%b %d, %Y'), try_strptime(trim(date), '%Y-%m-%d'))::DATE AS pd FROM news_articles),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title, text ORDER BY pd, article_id) AS rn
                     FROM p WHERE pd IS NOT NULL) WHERE rn = 1),
s AS (SELECT 'full_dataset' AS scope, * FROM k
      UNION ALL SELECT 'politics', * FROM k
      WHERE (label = 0 AND subject = 'politicsNews') OR (label = 1 AND subject = 'politics')),
r AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY pd, article_id) - 1 AS pos,
             count(*) OVER (PARTITION BY scope) AS n FROM s),
prepared AS (SELECT scope, CASE WHEN pos < floor(n * 0.7::DOUBLE) THEN 'train'
                                WHEN pos < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split,
                    article_id, label, pd AS parsed_date, subject, title, text FROM r)
SELECT scope, split, count(*)::BIGINT AS n, avg(label) AS pos_share, avg(label) BETWEEN 0.35 AND 0.65 AS balanced
FROM prepared GROUP BY scope, split
