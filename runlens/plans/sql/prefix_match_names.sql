, cat AS (SELECT nombre_cliente, min(_pos) AS p FROM dim_clients WHERE nombre_cliente IS NOT NULL GROUP BY 1),
ck AS (SELECT array_to_string(list_slice(string_split(regexp_replace(regexp_replace(lower(nombre_cliente), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g'), ' '), 1, 1), ' ') AS k, arg_min(nombre_cliente, p) AS hit FROM cat GROUP BY 1),
nm AS (SELECT DISTINCT cliente_nombre FROM staged WHERE tipo_cliente = 'NOMBRE')
SELECT nm.cliente_nombre, coalesce(ck.hit, nm.cliente_nombre) AS nombre_catalogo
FROM nm LEFT JOIN ck ON array_to_string(list_slice(string_split(regexp_replace(regexp_replace(lower(nm.cliente_nombre), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g'), ' '), 1, 1), ' ') = ck.k
