, un AS (SELECT cliente_nombre FROM staged WHERE tipo_cliente = 'NOMBRE' GROUP BY 1 HAVING NOT bool_or(cuit_cliente <> '')),
cat AS (SELECT DISTINCT nombre_cliente FROM dim_clients WHERE nombre_cliente IS NOT NULL),
pr AS (SELECT un.cliente_nombre, cat.nombre_cliente, regexp_replace(regexp_replace(strip_accents(lower(un.cliente_nombre)), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS fa, regexp_replace(regexp_replace(strip_accents(lower(cat.nombre_cliente)), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS fb
       FROM un CROSS JOIN cat)
SELECT cliente_nombre, arg_min(nombre_cliente, (levenshtein(fa, fb), nombre_cliente)) AS sugerencia,
  CAST(min(levenshtein(fa, fb)) AS BIGINT) AS distancia,
  1 - arg_min(levenshtein(fa, fb) * 1.0 / greatest(length(fa), length(fb)), (levenshtein(fa, fb), nombre_cliente)) AS similitud
FROM pr GROUP BY cliente_nombre
