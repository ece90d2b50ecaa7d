SELECT tipo_cliente, CAST(count(*) AS BIGINT) AS ejecuciones,
  round_even((count(*) * 1.0 / (SELECT count(*) FROM fact) * 100) * 10, 0) / 10 AS porcentaje
FROM fact WHERE tipo_cliente IS NOT NULL GROUP BY tipo_cliente
