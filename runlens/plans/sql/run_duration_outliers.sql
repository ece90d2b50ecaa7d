, r AS (SELECT DISTINCT ON (id) id, proceso_original, duracion_segundos FROM staged WHERE duracion_segundos > 0),
q AS (SELECT proceso_original, count(*) AS n, quantile_cont(duracion_segundos, 0.25) AS q1, quantile_cont(duracion_segundos, 0.75) AS q3
      FROM r GROUP BY 1)
SELECT r.id, r.proceso_original, r.duracion_segundos, q.q3 + 3 * (q.q3 - q.q1) AS limite
FROM r JOIN q ON r.proceso_original IS NOT DISTINCT FROM q.proceso_original
WHERE q.n >= 4 AND r.duracion_segundos > q.q3 + 3 * (q.q3 - q.q1)
