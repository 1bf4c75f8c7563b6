-- Dated articles per calendar month, by class and in total.
WITH p AS (SELECT label, coalesce(try_strptime(trim(date), '%B %d, %Y'), try_strptime(trim(date), '%d-%b-%y'), try_strptime(trim(date), '%b %d, %Y'), try_strptime(trim(date), '%Y-%m-%d'))::DATE AS pd FROM news_articles)
SELECT strftime(pd, '%Y-%m') AS month, count(*) FILTER (WHERE label = 0)::BIGINT AS n_real,
       count(*) FILTER (WHERE label = 1)::BIGINT AS n_fake, count(*)::BIGINT AS n_total
FROM p WHERE pd IS NOT NULL GROUP BY 1
