, g AS (SELECT herramienta, anio, mes, count(*) AS total FROM fact
  WHERE anio IS NOT NULL AND mes IS NOT NULL AND herramienta IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.herramienta, g.anio, g.mes, CAST(g.total AS BIGINT) AS total, CAST(coalesce(p.total, 0) AS BIGINT) AS anterior,
  CASE WHEN coalesce(p.total, 0) <> 0 THEN (g.total - p.total) * 1.0 / p.total * 100 END AS cambio_pct
FROM g LEFT JOIN g p ON p.herramienta = g.herramienta
  AND p.anio * 12 + p.mes = g.anio * 12 + g.mes - 1
