SELECT 'tipo_cliente' AS seccion, tipo_cliente AS etiqueta, CAST(count(*) AS BIGINT) AS valor,
  round_even((count(*) * 1.0 / (SELECT count(*) FROM fact) * 100) * 10, 0) / 10 AS porcentaje
FROM fact WHERE tipo_cliente IS NOT NULL GROUP BY tipo_cliente
UNION ALL
SELECT 'sin_cliente', proceso_original, CAST(count(*) AS BIGINT), NULL FROM fact
WHERE tipo_cliente = 'VACIO' AND proceso_original IS NOT NULL GROUP BY proceso_original
UNION ALL
SELECT 'cuit_dummy', cuit, ID_Cliente, NULL FROM dim_clients WHERE cuit_es_dummy
