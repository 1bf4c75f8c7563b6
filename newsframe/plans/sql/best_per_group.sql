-- Best logged politics validation run per model and per text field.
WITH runs AS (SELECT DISTINCT * FROM experiment_runs),
v AS (SELECT * FROM runs WHERE result_source = 'baseline' AND split = 'val' AND dataset_scope = 'politics'),
m AS (SELECT 'model' AS grouping, model AS group_value, run_id, f2_fake AS f2,
             row_number() OVER (PARTITION BY model ORDER BY f2_fake DESC, run_id) AS rn FROM v),
t AS (SELECT 'text_field', text_field, run_id, f2_fake,
             row_number() OVER (PARTITION BY text_field ORDER BY f2_fake DESC, run_id) FROM v)
SELECT grouping, group_value, run_id, f2 FROM (SELECT * FROM m UNION ALL SELECT * FROM t) WHERE rn = 1
