, r AS (SELECT DISTINCT ON (id) id, proceso_original, iniciado, coalesce(estado_normalizado = 'Erroneo', false) AS e
  FROM fact WHERE iniciado IS NOT NULL AND proceso_original IS NOT NULL),
g AS (SELECT *, sum(CASE WHEN e THEN 0 ELSE 1 END) OVER (PARTITION BY proceso_original ORDER BY iniciado, id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS isl FROM r),
s AS (SELECT proceso_original, isl, count(*) AS racha, min(iniciado) AS desde, max(iniciado) AS hasta FROM g WHERE e GROUP BY 1, 2)
SELECT proceso_original, CAST(racha AS BIGINT) AS racha, desde, hasta FROM s
QUALIFY row_number() OVER (PARTITION BY proceso_original ORDER BY racha DESC, isl) = 1
