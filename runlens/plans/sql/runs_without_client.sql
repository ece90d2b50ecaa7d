SELECT proceso_original, CAST(count(*) AS BIGINT) AS ejecuciones FROM fact
WHERE tipo_cliente = 'VACIO' AND proceso_original IS NOT NULL GROUP BY proceso_original
