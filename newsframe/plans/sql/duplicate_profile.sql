-- Surplus copies by whole row (id ignored) and by title and body; nulls compare equal.
SELECT (SELECT count(*) FROM news_articles)::BIGINT AS rows,
       ((SELECT count(*) FROM news_articles)
        - (SELECT count(*) FROM (SELECT DISTINCT title, text, subject, date, label FROM news_articles)))::BIGINT AS surplus_rows,
       ((SELECT count(*) FROM news_articles)
        - (SELECT count(*) FROM (SELECT DISTINCT title, text FROM news_articles)))::BIGINT AS surplus_content
