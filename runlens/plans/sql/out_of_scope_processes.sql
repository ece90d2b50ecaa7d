SELECT proceso_original, herramienta, CAST(count(*) AS BIGINT) AS ejecuciones FROM fact
WHERE NOT en_relevamiento AND proceso_original IS NOT NULL AND herramienta IS NOT NULL GROUP BY 1, 2
