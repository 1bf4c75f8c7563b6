-- First and last readable date per class.
WITH p AS (SELECT label, coalesce(try_strptime(trim(date), '%B %d, %Y'), try_strptime(trim(date), '%d-%b-%y'), try_strptime(trim(date), '%b %d, %Y'), try_strptime(trim(date), '%Y-%m-%d'))::DATE AS pd FROM news_articles),
l AS (SELECT 0 AS label UNION ALL SELECT 1)
SELECT l.label, min(p.pd) AS first_date, max(p.pd) AS last_date
FROM l LEFT JOIN p ON p.label = l.label GROUP BY l.label
