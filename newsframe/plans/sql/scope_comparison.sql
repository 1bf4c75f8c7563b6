-- Best and top-five validation F2 and best test F2 of logged sparse runs per scope.
WITH runs AS (SELECT DISTINCT * FROM experiment_runs),
b AS (SELECT * FROM runs WHERE result_source = 'baseline' AND dataset_scope IS NOT NULL),
v AS (SELECT dataset_scope, f2_fake, row_number() OVER (PARTITION BY dataset_scope ORDER BY f2_fake DESC, run_id) AS rn
      FROM b WHERE split = 'val')
SELECT s.dataset_scope,
       (SELECT max(f2_fake) FROM v WHERE v.dataset_scope = s.dataset_scope) AS best_val_f2,
       (SELECT avg(f2_fake) FROM v WHERE v.dataset_scope = s.dataset_scope AND rn <= 5) AS top5_val_f2,
       (SELECT max(f2_fake) FROM b WHERE b.dataset_scope = s.dataset_scope AND split = 'test') AS best_test_f2
FROM (SELECT DISTINCT dataset_scope FROM b) s
