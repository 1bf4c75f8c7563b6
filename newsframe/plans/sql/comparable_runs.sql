-- Full-data runs; test rows only wherever a source has them.
WITH runs AS (SELECT DISTINCT * FROM experiment_runs),
full_data AS (SELECT * FROM runs WHERE coalesce(sample_frac, 1.0) >= 1.0),
flag AS (SELECT *, bool_or(split = 'test') OVER (PARTITION BY result_source) AS has_test FROM full_data)
SELECT run_id, result_source, split FROM flag WHERE NOT has_test OR split = 'test'
