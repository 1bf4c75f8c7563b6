-- Category counts of every model whose annotations are complete.
WITH tax AS (SELECT * FROM (VALUES ('lenguaje_neutral_en_fake', 1), ('titulo_ambiguo', 2), ('ironia_sarcasmo', 3),
  ('informacion_parcialmente_verdadera', 4), ('sesgo_fuente', 5), ('tema_politico_cargado', 6), ('otro', 7)) t(category, ord)),
c AS (SELECT *, trim(coalesce(category, '')) AS cat FROM error_reviews),
status AS (SELECT model, count(*) > 0 AND count(*) FILTER (WHERE cat = '' OR cat NOT IN (SELECT category FROM tax)) = 0 AS complete
                   FROM c GROUP BY model),
counts AS (SELECT c.model, tax.category, tax.ord, count(*)::BIGINT AS n FROM c JOIN tax ON c.cat = tax.category GROUP BY ALL)
SELECT counts.* FROM counts JOIN status ON counts.model IS NOT DISTINCT FROM status.model WHERE status.complete
