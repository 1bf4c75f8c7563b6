-- Annotation rows whose category lies outside the taxonomy.
WITH tax AS (SELECT * FROM (VALUES ('lenguaje_neutral_en_fake', 1), ('titulo_ambiguo', 2), ('ironia_sarcasmo', 3),
  ('informacion_parcialmente_verdadera', 4), ('sesgo_fuente', 5), ('tema_politico_cargado', 6), ('otro', 7)) t(category, ord)),
c AS (SELECT *, trim(coalesce(category, '')) AS cat FROM error_reviews)
SELECT news_id, model, category, 'unknown_category' AS reason FROM c
WHERE cat <> '' AND cat NOT IN (SELECT category FROM tax)
