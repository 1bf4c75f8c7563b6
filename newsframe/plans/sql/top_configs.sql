-- The ten best logged politics validation runs of sparse models.
WITH runs AS (SELECT DISTINCT * FROM experiment_runs),
r AS (SELECT *, row_number() OVER (ORDER BY f2_fake DESC, run_id) AS place
      FROM runs WHERE result_source = 'baseline' AND split = 'val' AND dataset_scope = 'politics')
SELECT place::INTEGER AS place, run_id, model, vectorizer, text_field, f2_fake AS f2 FROM r WHERE place <= 10
