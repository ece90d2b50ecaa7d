, ids AS (SELECT * REPLACE (CASE WHEN regexp_full_match(i, '[0-9]{10,11}') AND NOT regexp_full_match(i, '0*[0-9]{1,2}') THEN i END AS i) FROM (
    SELECT 's' AS src, Cliente AS name, regexp_replace(replace(replace(Cuit, '-', ''), ' ', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS i FROM survey_clients
    UNION ALL SELECT 'r', razon_social, regexp_replace(replace(replace(RFC, '-', ''), ' ', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') FROM tax_registry
    UNION ALL SELECT DISTINCT 'c', cli, replace(replace(cli, '-', ''), ' ', '') FROM classified) x),
known AS (SELECT src, regexp_replace(regexp_replace(upper(name), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS k, min(i) AS i, count(DISTINCT i) AS n
  FROM ids WHERE src <> 'c' AND i IS NOT NULL GROUP BY ALL HAVING k <> ''),
origin AS (SELECT c.id, c.cliente, c.tipo_cliente, own.i AS own, s.i AS si, r.i AS ri,
    CASE WHEN c.tipo_cliente = 'VACIO' THEN 'vacio' WHEN own.i IS NOT NULL THEN 'cuit' WHEN s.n = 1 THEN 'relevamiento'
         WHEN s.n > 1 THEN 'ambiguo' WHEN r.n = 1 THEN 'registro' WHEN r.n > 1 THEN 'ambiguo' ELSE 'ninguno' END AS origen
  FROM (SELECT DISTINCT ON (id) * FROM classified) c LEFT JOIN ids own ON own.src = 'c' AND own.name = c.cli
  LEFT JOIN known s ON s.src = 's' AND s.k = upper(c.cli) LEFT JOIN known r ON r.src = 'r' AND r.k = upper(c.cli))
SELECT id, cliente AS cliente_anterior, CASE origen WHEN 'vacio' THEN NULL WHEN 'cuit' THEN own WHEN 'relevamiento' THEN si
  WHEN 'registro' THEN ri ELSE cliente END AS cliente_nuevo, origen FROM origin
