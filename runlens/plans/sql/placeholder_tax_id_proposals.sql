, c AS (SELECT _pos, ID_Cliente, regexp_replace(Cliente, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS nombre_cliente, upper(regexp_replace(regexp_replace(Cliente, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g')) AS n FROM survey_clients
  WHERE coalesce(regexp_replace(replace(replace(Cuit, '-', ''), ' ', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '') = '' OR regexp_full_match(coalesce(regexp_replace(replace(replace(Cuit, '-', ''), ' ', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), ''), '0*[0-9]{1,2}')),
g AS (SELECT upper(regexp_replace(regexp_replace(razon_social, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g')) AS l, coalesce(regexp_replace(replace(replace(RFC, '-', ''), ' ', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '') AS r FROM tax_registry WHERE r <> '' AND NOT regexp_full_match(r, '0*[0-9]{1,2}'))
SELECT c._pos, c.ID_Cliente, c.nombre_cliente, count(DISTINCT g.r) AS candidatos, CASE WHEN count(DISTINCT g.r) = 1 THEN min(g.r) END AS cuit_propuesto
FROM c LEFT JOIN g ON c.n <> '' AND (g.l = c.n OR starts_with(g.l, c.n || ' ')) GROUP BY ALL
