SELECT 'dim_clientes' AS tabla, CAST((SELECT count(*) FROM dim_clients) AS BIGINT) AS filas
UNION ALL SELECT 'dim_relevamiento', (SELECT count(*) FROM requirements)
UNION ALL SELECT 'dim_herramientas', (SELECT count(DISTINCT herramienta) FROM (SELECT herramienta FROM requirements UNION ALL SELECT herramienta FROM fact WHERE NOT en_relevamiento) t)
UNION ALL SELECT 'fact_ejecuciones', (SELECT count(*) FROM fact)
UNION ALL SELECT 'fact_esperado', (SELECT count(*) FROM expected)
