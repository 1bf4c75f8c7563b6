-- The widened politics subset; core marks the default subset.
SELECT article_id, label, subject,
       (label = 0 AND subject = 'politicsNews') OR (label = 1 AND subject = 'politics') AS core
FROM news_articles
WHERE (label = 0 AND subject = 'politicsNews')
   OR (label = 1 AND subject IN ('politics', 'Government News', 'left-news'))
