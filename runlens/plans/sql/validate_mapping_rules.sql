, listed AS (SELECT DISTINCT regla, regexp_replace(regexp_replace(k, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS clave, destino FROM (
    SELECT 'cliente' AS regla, variante AS k, canonico AS destino FROM client_aliases UNION ALL SELECT 'proceso', proceso, herramienta FROM process_rules) x),
surveyed AS (SELECT DISTINCT regla, v, regexp_replace(regexp_replace(strip_accents(lower(v)), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS f FROM (
    SELECT 'cliente' AS regla, nombre_cliente AS v FROM requirements UNION ALL SELECT 'cliente', cuit FROM requirements
    UNION ALL SELECT 'proceso', herramienta FROM requirements) y WHERE v <> '')
SELECT regla, clave, destino,
  (SELECT count(*) FROM clean_runs c WHERE CASE regla WHEN 'cliente' THEN c.cliente ELSE c.proceso END = clave) AS corridas,
  EXISTS (SELECT 1 FROM surveyed s WHERE s.regla = l.regla AND s.v = destino) AS destino_relevado,
  CASE WHEN NOT EXISTS (SELECT 1 FROM surveyed s WHERE s.regla = l.regla AND s.v = destino) THEN
    (SELECT CASE WHEN count(*) = 1 THEN min(s.v) END FROM surveyed s WHERE s.regla = l.regla
     AND s.f = regexp_replace(regexp_replace(strip_accents(lower(destino)), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g')) END AS sugerencia
FROM listed l
