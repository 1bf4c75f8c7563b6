-- Annotated errors per model and taxonomy category.
WITH tax AS (SELECT * FROM (VALUES ('lenguaje_neutral_en_fake', 1), ('titulo_ambiguo', 2), ('ironia_sarcasmo', 3),
  ('informacion_parcialmente_verdadera', 4), ('sesgo_fuente', 5), ('tema_politico_cargado', 6), ('otro', 7)) t(category, ord)),
c AS (SELECT *, trim(coalesce(category, '')) AS cat FROM error_reviews)
SELECT c.model, tax.category, tax.ord, count(*)::BIGINT AS n FROM c JOIN tax ON c.cat = tax.category GROUP BY ALL
