SELECT 'resumen' AS reporte, CAST(12 AS BIGINT) AS filas
UNION ALL SELECT 'cobertura', (SELECT count(DISTINCT tipo_cliente) FROM fact)
UNION ALL SELECT 'sin_cliente', (SELECT count(DISTINCT proceso_original) FROM fact WHERE tipo_cliente = 'VACIO')
UNION ALL SELECT 'sin_herramienta', (SELECT count(*) FROM (SELECT DISTINCT proceso_original, herramienta FROM fact
  WHERE NOT en_relevamiento AND proceso_original IS NOT NULL AND herramienta IS NOT NULL) t)
UNION ALL SELECT 'top_clientes', (SELECT least(50, count(DISTINCT nombre_cliente_canonico)) FROM fact
  WHERE nombre_cliente_canonico <> '')
UNION ALL SELECT 'top_procesos', (SELECT count(*) FROM (SELECT DISTINCT proceso_original, herramienta, en_relevamiento
  FROM fact WHERE proceso_original IS NOT NULL AND herramienta IS NOT NULL AND en_relevamiento IS NOT NULL) t)
UNION ALL SELECT 'errores', (SELECT count(*) FROM (SELECT DISTINCT proceso_original, nombre_cliente_canonico FROM fact
  WHERE coalesce(estado_normalizado = 'Erroneo', false) AND proceso_original IS NOT NULL AND nombre_cliente_canonico IS NOT NULL) t)
