, cat AS (SELECT nombre_cliente, min(_pos) AS p FROM dim_clients WHERE nombre_cliente IS NOT NULL GROUP BY 1),
ck AS (SELECT array_to_string(list_slice(string_split(regexp_replace(regexp_replace(lower(nombre_cliente), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g'), ' '), 1, 1), ' ') AS k, arg_min(nombre_cliente, p) AS hit FROM cat GROUP BY 1),
nm AS (SELECT DISTINCT cliente FROM clean_runs WHERE cliente IS NOT NULL AND cliente <> ''
       AND lower(cliente) NOT IN ('no definido', 'nan') AND NOT regexp_full_match(cliente, '[0-9]{10,11}'))
SELECT nm.cliente,
  CASE WHEN a.c IS NOT NULL THEN a.c WHEN ck.hit IS NOT NULL THEN ck.hit ELSE nm.cliente END AS nombre_resuelto,
  CASE WHEN a.c IS NOT NULL THEN 'alias' WHEN ck.hit IS NOT NULL THEN 'prefijo' ELSE 'ninguno' END AS via
FROM nm LEFT JOIN alias_rules a ON nm.cliente = a.v LEFT JOIN ck ON array_to_string(list_slice(string_split(regexp_replace(regexp_replace(lower(nm.cliente), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g'), ' '), 1, 1), ' ') = ck.k
