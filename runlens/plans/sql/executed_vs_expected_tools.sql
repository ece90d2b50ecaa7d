, rq AS (SELECT DISTINCT gerente_responsable, cuit, nombre_cliente, herramienta FROM requirements WHERE usa_herramienta),
mine AS (SELECT * FROM rq WHERE EXISTS (SELECT 1 FROM expected e WHERE e.cuit IS NOT DISTINCT FROM rq.cuit
         AND e.nombre_cliente IS NOT DISTINCT FROM rq.nombre_cliente AND e.herramienta IS NOT DISTINCT FROM rq.herramienta)),
ran AS (SELECT DISTINCT nombre_cliente_canonico AS c, herramienta AS t FROM fact WHERE coalesce(estado_normalizado = 'Correcto', false) AND en_relevamiento AND herramienta IS NOT NULL),
ex AS (SELECT gerente_responsable AS g, count(DISTINCT herramienta) AS n FROM mine GROUP BY 1),
ej AS (SELECT m.g, count(DISTINCT ran.t) AS n FROM (SELECT DISTINCT gerente_responsable AS g, nombre_cliente AS c FROM mine) m
       JOIN ran ON m.c = ran.c GROUP BY 1)
SELECT mg.gerente_responsable, CAST(coalesce(ex.n, 0) AS BIGINT) AS herramientas_esperadas,
  CAST(coalesce(ej.n, 0) AS BIGINT) AS herramientas_ejecutadas
FROM (SELECT DISTINCT gerente_responsable FROM rq) mg
LEFT JOIN ex ON mg.gerente_responsable IS NOT DISTINCT FROM ex.g
LEFT JOIN ej ON mg.gerente_responsable IS NOT DISTINCT FROM ej.g
