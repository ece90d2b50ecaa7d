, e AS (SELECT nombre_cliente, herramienta, anio, mes, CAST(sum(ejecuciones_esperadas) AS BIGINT) AS esperadas
  FROM expected GROUP BY 1, 2, 3, 4),
a AS (SELECT nombre_cliente_canonico AS n, herramienta AS h, anio, mes, count(*) AS c FROM fact WHERE coalesce(estado_normalizado = 'Correcto', false) GROUP BY 1, 2, 3, 4)
SELECT e.nombre_cliente, e.herramienta, e.anio, e.mes, e.esperadas, CAST(coalesce(a.c, 0) AS BIGINT) AS exitosas,
  coalesce(a.c, 0) * 1.0 / e.esperadas * 100 AS cumplimiento
FROM e LEFT JOIN a ON e.nombre_cliente = a.n AND e.herramienta = a.h AND e.anio = a.anio AND e.mes = a.mes
