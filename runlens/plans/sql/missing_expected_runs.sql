, e AS (SELECT nombre_cliente, herramienta, anio, mes, CAST(sum(ejecuciones_esperadas) AS BIGINT) AS esperadas
  FROM expected GROUP BY 1, 2, 3, 4),
g AS (SELECT nombre_cliente, herramienta,
        CASE WHEN count(DISTINCT gerente_responsable) = 1 AND count_if(gerente_responsable IS NULL) = 0
             THEN min(gerente_responsable) END AS gerente_responsable
      FROM requirements WHERE usa_herramienta GROUP BY 1, 2)
SELECT e.nombre_cliente, e.herramienta, e.anio, e.mes, e.esperadas, g.gerente_responsable
FROM e LEFT JOIN g ON e.nombre_cliente = g.nombre_cliente AND e.herramienta = g.herramienta
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.estado_normalizado = 'Correcto' AND f.nombre_cliente_canonico = e.nombre_cliente
                  AND f.herramienta = e.herramienta AND f.anio = e.anio AND f.mes = e.mes)
