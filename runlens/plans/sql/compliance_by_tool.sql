, e AS (SELECT herramienta, CAST(sum(ejecuciones_esperadas) AS BIGINT) AS esperadas FROM expected GROUP BY 1),
p AS (SELECT DISTINCT herramienta, nombre_cliente FROM expected),
a AS (SELECT f.herramienta, count(*) AS c FROM fact f WHERE coalesce(f.estado_normalizado = 'Correcto', false)
      AND EXISTS (SELECT 1 FROM p WHERE p.herramienta = f.herramienta AND p.nombre_cliente = f.nombre_cliente_canonico)
      GROUP BY 1)
SELECT e.herramienta, e.esperadas, CAST(coalesce(a.c, 0) AS BIGINT) AS exitosas_rve,
  coalesce(coalesce(a.c, 0) * 1.0 / nullif(e.esperadas, 0) * 100, 0) AS cumplimiento
FROM e LEFT JOIN a ON e.herramienta IS NOT DISTINCT FROM a.herramienta
