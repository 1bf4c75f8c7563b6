-- Class balance of every prepared scope and split; all twelve cells.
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
                    article_id, label, pd AS parsed_date, subject, title, text FROM r),
grid AS (SELECT * FROM (VALUES ('full_dataset'), ('politics')) a(scope),
                       (VALUES ('train'), ('val'), ('test')) b(split), (VALUES (0), (1)) c(label)),
cells AS (SELECT g.scope, g.split, g.label, count(p.article_id) AS n
          FROM grid g LEFT JOIN prepared p ON p.scope = g.scope AND p.split = g.split AND p.label = g.label
          GROUP BY ALL)
SELECT scope, split, label, n::BIGINT AS n,
       coalesce(round_even(100.0 * n / nullif(sum(n) OVER (PARTITION BY scope, split), 0), 2), 0.0) AS pct,
       (sum(n) OVER (PARTITION BY scope, split))::BIGINT AS split_total
FROM cells
