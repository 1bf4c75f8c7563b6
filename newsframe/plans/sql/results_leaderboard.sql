-- Comparable runs of all families: politics first, then F2 descending, then run id.
WITH runs AS (SELECT DISTINCT * FROM experiment_runs),
full_data AS (SELECT * FROM runs WHERE coalesce(sample_frac, 1.0) >= 1.0),
flag AS (SELECT *, bool_or(split = 'test') OVER (PARTITION BY result_source) AS has_test FROM full_data),
kept AS (SELECT * FROM flag WHERE NOT has_test OR split = 'test')
SELECT run_id, result_source, model, dataset_scope, split, f2_fake AS f2, accuracy,
       CASE WHEN isnan(roc_auc) THEN NULL ELSE roc_auc END AS roc_auc,
       row_number() OVER (ORDER BY CASE WHEN dataset_scope = 'politics' THEN 0 ELSE 1 END, f2_fake DESC, run_id)::INTEGER AS place
FROM kept
