-- 70/15/15 split of all dated articles by (date, id), cut by row count in double arithmetic.
WITH p AS (SELECT article_id, coalesce(try_strptime(trim(date), '%B %d, %Y'), try_strptime(trim(date), '%d-%b-%y'), try_strptime(trim(date), '%b %d, %Y'), try_strptime(trim(date), '%Y-%m-%d'))::DATE AS pd FROM news_articles),
r AS (SELECT article_id, pd, row_number() OVER (ORDER BY pd, article_id) - 1 AS pos, count(*) OVER () AS n
      FROM p WHERE pd IS NOT NULL)
SELECT article_id, pd AS parsed_date,
       CASE WHEN pos < floor(n * 0.7::DOUBLE) THEN 'train' WHEN pos < floor(n * 0.85::DOUBLE) THEN 'val'
            ELSE 'test' END AS split
FROM r
