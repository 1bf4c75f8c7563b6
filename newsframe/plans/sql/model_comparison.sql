-- The best comparable run of each source and readable label on politics.
WITH runs AS (SELECT DISTINCT * FROM experiment_runs),
full_data AS (SELECT * FROM runs WHERE coalesce(sample_frac, 1.0) >= 1.0),
flag AS (SELECT *, bool_or(split = 'test') OVER (PARTITION BY result_source) AS has_test FROM full_data),
labelled AS (SELECT *, CASE WHEN model IN ('distilbert', 'distilbert-base-uncased') THEN 'DistilBERT'
    WHEN representation IS NOT NULL THEN representation || ' / ' || model ELSE model END AS label,
    CASE WHEN isnan(f2_fake) THEN -1 ELSE f2_fake END AS f2_order
  FROM flag WHERE (NOT has_test OR split = 'test') AND dataset_scope = 'politics'
    AND result_source IN ('baseline', 'linguistic', 'embedding', 'transformer')),
ranked AS (SELECT *, count(*) OVER (PARTITION BY result_source, label) AS runs,
    row_number() OVER (PARTITION BY result_source, label ORDER BY f2_order DESC, run_id) AS r FROM labelled)
SELECT (row_number() OVER (ORDER BY f2_order DESC, result_source, label))::INT AS place, result_source, label, runs, run_id,
  split, f2_fake AS f2, recall_fake AS recall, accuracy FROM ranked WHERE r = 1
