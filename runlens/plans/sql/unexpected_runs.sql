SELECT nombre_cliente_canonico, herramienta, CAST(count(*) AS BIGINT) AS ejecuciones,
  CAST(count(DISTINCT CASE WHEN anio IS NOT NULL AND mes IS NOT NULL THEN anio * 100 + mes END) AS BIGINT) AS meses
FROM fact f WHERE coalesce(estado_normalizado = 'Correcto', false) AND en_relevamiento AND nombre_cliente_canonico IS NOT NULL AND nombre_cliente_canonico <> ''
  AND NOT EXISTS (SELECT 1 FROM expected e WHERE e.nombre_cliente = f.nombre_cliente_canonico AND e.herramienta = f.herramienta)
GROUP BY 1, 2
