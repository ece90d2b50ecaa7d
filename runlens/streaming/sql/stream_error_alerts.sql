, h AS (SELECT herramienta, CAST(date_trunc('hour', iniciado) AS TIMESTAMP) AS hora_inicio,
      CAST(count(*) AS BIGINT) AS total, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Erroneo', false), false)) AS BIGINT) AS erroneas
  FROM (SELECT DISTINCT ON (id) * FROM fact) f WHERE iniciado IS NOT NULL AND herramienta IS NOT NULL GROUP BY 1, 2)
SELECT herramienta, hora_inicio, total, erroneas FROM h WHERE total >= 10 AND erroneas >= 0.5 * total
