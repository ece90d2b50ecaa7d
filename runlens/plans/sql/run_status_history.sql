, states AS (SELECT id, cambiado, CASE estado WHEN 0 THEN 'Correcto' WHEN 1 THEN 'Erroneo' WHEN 2 THEN 'Erroneo' ELSE CAST(estado AS VARCHAR) END AS s
  FROM (SELECT DISTINCT * FROM run_versions) QUALIFY row_number() OVER (PARTITION BY id, cambiado ORDER BY cambio DESC) = 1),
firsts AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY cambiado) AS n, count(*) OVER (PARTITION BY id) AS total FROM states
  QUALIFY n = 1 OR s IS DISTINCT FROM lag(s) OVER (PARTITION BY id ORDER BY cambiado))
SELECT id, cambiado AS desde, lead(cambiado) OVER w AS hasta, s AS estado_normalizado, CAST(coalesce(lead(n) OVER w, total + 1) - n AS BIGINT) AS estados
FROM firsts WINDOW w AS (PARTITION BY id ORDER BY cambiado)
