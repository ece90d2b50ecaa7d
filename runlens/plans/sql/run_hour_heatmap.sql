SELECT CAST(isodow(iniciado) AS INTEGER) AS dia, CAST(hour(iniciado) AS INTEGER) AS hora,
  CAST(count(*) AS BIGINT) AS total, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Erroneo', false), false)) AS BIGINT) AS erroneas, count_if(coalesce(estado_normalizado = 'Erroneo', false)) * 1.0 / count(*) * 100 AS pct_error
FROM fact WHERE iniciado IS NOT NULL GROUP BY 1, 2
