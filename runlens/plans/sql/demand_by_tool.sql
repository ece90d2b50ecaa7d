SELECT r.herramienta, r.requeridos, CAST(coalesce(e.s, 0) AS BIGINT) AS esperadas
FROM (SELECT herramienta, CAST(count(*) AS BIGINT) AS requeridos FROM requirements WHERE usa_herramienta GROUP BY 1) r
LEFT JOIN (SELECT herramienta, sum(ejecuciones_esperadas) AS s FROM expected GROUP BY 1) e
  ON r.herramienta IS NOT DISTINCT FROM e.herramienta
