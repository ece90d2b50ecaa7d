, r AS (SELECT nombre_cliente_canonico AS n, herramienta AS h, count(*) AS k FROM fact
  WHERE coalesce(estado_normalizado = 'Correcto', false) AND nombre_cliente_canonico <> '' AND herramienta <> '' GROUP BY 1, 2),
p AS (SELECT DISTINCT nombre_cliente, herramienta FROM expected)
SELECT r.n AS nombre_corrida, r.h AS herramienta_corrida, p.nombre_cliente, p.herramienta, r.k AS exitosas
FROM r JOIN p ON regexp_replace(regexp_replace(strip_accents(lower(r.n)), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') = regexp_replace(regexp_replace(strip_accents(lower(p.nombre_cliente)), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AND regexp_replace(regexp_replace(strip_accents(lower(r.h)), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') = regexp_replace(regexp_replace(strip_accents(lower(p.herramienta)), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g')
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.nombre_cliente = r.n AND q.herramienta = r.h)
