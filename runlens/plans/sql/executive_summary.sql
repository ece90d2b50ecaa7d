SELECT 'total' AS seccion, NULL::BIGINT AS anio, NULL::BIGINT AS mes, NULL::VARCHAR AS herramienta,
  CAST(count(*) AS BIGINT) AS total, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Correcto', false), false)) AS BIGINT) AS exitosas, CAST(count(DISTINCT coalesce(nombre_cliente_canonico, '')) AS BIGINT) AS clientes FROM fact
UNION ALL
SELECT 'mes', anio, mes, NULL, CAST(count(*) AS BIGINT), CAST(count_if(coalesce(coalesce(estado_normalizado = 'Correcto', false), false)) AS BIGINT), CAST(count(DISTINCT coalesce(nombre_cliente_canonico, '')) AS BIGINT) FROM fact GROUP BY anio, mes
UNION ALL
SELECT 'herramienta', NULL, NULL, herramienta, CAST(count(*) AS BIGINT), CAST(count_if(coalesce(coalesce(estado_normalizado = 'Correcto', false), false)) AS BIGINT), CAST(count(DISTINCT coalesce(nombre_cliente_canonico, '')) AS BIGINT) FROM fact GROUP BY herramienta
