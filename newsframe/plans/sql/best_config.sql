-- Best logged sparse validation run per scope.
WITH runs AS (SELECT DISTINCT * FROM experiment_runs),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_scope ORDER BY f2_fake DESC, run_id) AS rn
      FROM runs WHERE result_source = 'baseline' AND split = 'val' AND dataset_scope IS NOT NULL)
SELECT dataset_scope, run_id, model, vectorizer, text_field, f2_fake AS f2 FROM r WHERE rn = 1
