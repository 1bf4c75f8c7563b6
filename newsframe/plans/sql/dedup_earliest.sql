-- Earliest published copy per (title, text), ties by load order.
WITH p AS (SELECT *, coalesce(try_strptime(trim(date), '%B %d, %Y'), try_strptime(trim(date), '%d-%b-%y'), try_strptime(trim(date), '%b %d, %Y'), try_strptime(trim(date), '%Y-%m-%d'))::DATE AS pd FROM news_articles),
r AS (SELECT *, row_number() OVER (PARTITION BY title, text ORDER BY pd, article_id) AS rn FROM p WHERE pd IS NOT NULL)
SELECT article_id, label, pd AS parsed_date FROM r WHERE rn = 1
