SELECT CAST(iniciado AS DATE) AS fecha, nombre_cliente_canonico, CAST(count(DISTINCT id) AS BIGINT) AS ejecuciones
FROM fact WHERE iniciado IS NOT NULL GROUP BY 1, 2
