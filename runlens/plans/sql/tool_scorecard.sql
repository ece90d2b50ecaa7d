SELECT herramienta, en_relevamiento, CAST(count(*) AS BIGINT) AS total, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Correcto', false), false)) AS BIGINT) AS exitosas, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Erroneo', false), false)) AS BIGINT) AS erroneas,
  count_if(coalesce(estado_normalizado = 'Correcto', false)) * 1.0 / count(*) * 100 AS tasa_exito,
  count(*) * 1.0 / (SELECT count(*) FROM fact) * 100 AS share
FROM fact GROUP BY 1, 2
