-- Per reviewed model: rows, blank and invalid categories, completeness.
WITH tax AS (SELECT * FROM (VALUES ('lenguaje_neutral_en_fake', 1), ('titulo_ambiguo', 2), ('ironia_sarcasmo', 3),
  ('informacion_parcialmente_verdadera', 4), ('sesgo_fuente', 5), ('tema_politico_cargado', 6), ('otro', 7)) t(category, ord)),
c AS (SELECT *, trim(coalesce(category, '')) AS cat FROM error_reviews)
SELECT model, count(*)::BIGINT AS rows, count(*) FILTER (WHERE cat = '')::BIGINT AS blank,
       count(*) FILTER (WHERE cat <> '' AND cat NOT IN (SELECT category FROM tax))::BIGINT AS invalid,
       count(*) > 0 AND count(*) FILTER (WHERE cat = '') = 0
         AND count(*) FILTER (WHERE cat <> '' AND cat NOT IN (SELECT category FROM tax)) = 0 AS complete
FROM c GROUP BY model
