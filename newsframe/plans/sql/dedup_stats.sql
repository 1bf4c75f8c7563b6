-- Rows before and after content dedup of dated articles, and label conflicts.
WITH p AS (SELECT *, coalesce(try_strptime(trim(date), '%B %d, %Y'), try_strptime(trim(date), '%d-%b-%y'), try_strptime(trim(date), '%b %d, %Y'), try_strptime(trim(date), '%Y-%m-%d'))::DATE AS pd FROM news_articles),
g AS (SELECT count(*) AS n, count(DISTINCT label) AS k FROM p WHERE pd IS NOT NULL GROUP BY title, text)
SELECT coalesce(sum(n), 0)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after,
       (coalesce(sum(n), 0) - count(*))::BIGINT AS removed, count(*) FILTER (WHERE k > 1)::BIGINT AS label_conflicts
FROM g
