SELECT anio, mes, tipo_cliente, CAST(count(*) AS BIGINT) AS ejecuciones, CAST(count_if(coalesce(cuit_cliente <> '', false)) AS BIGINT) AS resueltas,
  count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY anio, mes) * 100 AS pct_mes
FROM staged GROUP BY 1, 2, 3
