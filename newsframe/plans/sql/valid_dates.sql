-- Per class: rows, unreadable dates and rows kept.
WITH p AS (SELECT label, coalesce(try_strptime(trim(date), '%B %d, %Y'), try_strptime(trim(date), '%d-%b-%y'), try_strptime(trim(date), '%b %d, %Y'), try_strptime(trim(date), '%Y-%m-%d'))::DATE AS pd FROM news_articles),
l AS (SELECT 0 AS label UNION ALL SELECT 1)
SELECT l.label, count(p.label)::BIGINT AS rows, count(p.label) FILTER (WHERE p.pd IS NULL)::BIGINT AS unparseable,
       count(p.pd)::BIGINT AS kept
FROM l LEFT JOIN p ON p.label = l.label GROUP BY l.label
