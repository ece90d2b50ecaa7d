SELECT proceso_original, herramienta, en_relevamiento, CAST(count(*) AS BIGINT) AS ejecuciones,
  CAST(count_if(coalesce(coalesce(estado_normalizado = 'Correcto', false), false)) AS BIGINT) AS correctas, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Erroneo', false), false)) AS BIGINT) AS erroneas,
  round_even((count_if(coalesce(estado_normalizado = 'Correcto', false)) * 1.0 / count(*) * 100) * 10, 0) / 10 AS tasa_exito
FROM fact WHERE proceso_original IS NOT NULL AND herramienta IS NOT NULL AND en_relevamiento IS NOT NULL
GROUP BY 1, 2, 3
