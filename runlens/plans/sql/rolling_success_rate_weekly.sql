, g AS (SELECT herramienta, CAST(date_trunc('week', iniciado) AS DATE) AS w, count(*) AS total,
  count_if(coalesce(estado_normalizado = 'Correcto', false)) AS ok FROM fact
  WHERE iniciado IS NOT NULL AND herramienta IS NOT NULL GROUP BY 1, 2)
SELECT g.herramienta, g.w AS semana_inicio, CAST(g.total AS BIGINT) AS total, CAST(g.ok AS BIGINT) AS exitosas,
  CAST(sum(h.total) AS BIGINT) AS total_4s, CAST(sum(h.ok) AS BIGINT) AS exitosas_4s, sum(h.ok) * 1.0 / sum(h.total) * 100 AS tasa_4s
FROM g JOIN g h ON h.herramienta = g.herramienta AND h.w BETWEEN g.w - INTERVAL 21 DAY AND g.w
GROUP BY g.herramienta, g.w, g.total, g.ok
