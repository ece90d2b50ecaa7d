, r AS (SELECT row_number() OVER () AS rid, herramienta,
      list_filter(regexp_extract_all(lower(observaciones), '\p{L}+'), lambda w: length(w) >= 3) AS ws
  FROM fact WHERE coalesce(estado_normalizado = 'Erroneo', false) AND herramienta IS NOT NULL AND observaciones IS NOT NULL),
w AS (SELECT rid, herramienta, unnest(ws) AS palabra FROM r),
g AS (SELECT herramienta, palabra, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT rid) AS BIGINT) AS runs FROM w GROUP BY 1, 2)
SELECT herramienta, palabra, n, runs FROM g
QUALIFY row_number() OVER (PARTITION BY herramienta ORDER BY n DESC, palabra) <= 20
