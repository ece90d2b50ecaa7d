, s AS (SELECT 'linea_servicio' AS segmentador, gerente_responsable AS valor, * FROM fact
  UNION ALL SELECT 'cliente', nombre_cliente_canonico, * FROM fact
  UNION ALL SELECT 'herramienta', herramienta, * FROM fact
  UNION ALL SELECT 'usuario', lower(username), * FROM fact)
SELECT segmentador, valor, 'total' AS seccion, NULL::BIGINT AS anio, NULL::BIGINT AS mes, NULL::VARCHAR AS herramienta,
  count(*) AS total, count_if(coalesce(estado_normalizado = 'Correcto', false)) AS exitosas, count(DISTINCT coalesce(nombre_cliente_canonico, '')) AS clientes FROM s GROUP BY 1, 2
UNION ALL
SELECT segmentador, valor, 'mes', anio, mes, NULL, count(*), count_if(coalesce(estado_normalizado = 'Correcto', false)), count(DISTINCT coalesce(nombre_cliente_canonico, '')) FROM s GROUP BY ALL
UNION ALL
SELECT segmentador, valor, 'herramienta', NULL, NULL, herramienta, count(*), count_if(coalesce(estado_normalizado = 'Correcto', false)), count(DISTINCT coalesce(nombre_cliente_canonico, '')) FROM s GROUP BY ALL
