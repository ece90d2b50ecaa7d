, e AS (SELECT nombre_cliente, herramienta, anio, mes, CAST(sum(ejecuciones_esperadas) AS BIGINT) AS esperadas
  FROM expected GROUP BY 1, 2, 3, 4),
a AS (SELECT nombre_cliente_canonico AS n, herramienta AS h, anio, mes, count(*) AS c FROM fact WHERE coalesce(estado_normalizado = 'Correcto', false) GROUP BY 1, 2, 3, 4),
av AS (SELECT e.nombre_cliente, e.herramienta, e.anio, e.mes, e.esperadas, coalesce(a.c, 0) AS exitosas
  FROM e LEFT JOIN a ON e.nombre_cliente = a.n AND e.herramienta = a.h AND e.anio = a.anio AND e.mes = a.mes),
g AS (SELECT nombre_cliente, herramienta,
        CASE WHEN count(DISTINCT gerente_responsable) = 1 AND count_if(gerente_responsable IS NULL) = 0
             THEN min(gerente_responsable) END AS gerente_responsable
      FROM requirements WHERE usa_herramienta GROUP BY 1, 2)
SELECT g.gerente_responsable, av.anio, av.mes, CAST(sum(av.esperadas) AS BIGINT) AS esperadas,
  CAST(sum(av.exitosas) AS BIGINT) AS exitosas,
  coalesce(sum(av.exitosas) * 1.0 / nullif(sum(av.esperadas), 0) * 100, 0) AS cumplimiento
FROM av LEFT JOIN g ON av.nombre_cliente = g.nombre_cliente AND av.herramienta = g.herramienta
GROUP BY 1, 2, 3
