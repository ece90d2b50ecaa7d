, staff AS (SELECT username, e_mail, Linea, Sublinea FROM (
  SELECT lower(split_part(regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '@', 1)) AS username, regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS e_mail, Linea, Sublinea, _pos
  FROM staff_roster WHERE e_mail IS NOT NULL AND regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') <> '') t
QUALIFY row_number() OVER (PARTITION BY username ORDER BY _pos) = 1),
tools AS (SELECT herramienta, bool_or(f) AS en_relevamiento FROM (
  SELECT herramienta, true AS f FROM requirements
  UNION ALL SELECT herramienta, false AS f FROM fact WHERE NOT en_relevamiento) t
WHERE herramienta IS NOT NULL GROUP BY herramienta),
k AS (SELECT 'dim_clientes' AS relacion, cuit_cliente AS k FROM fact UNION ALL SELECT 'dim_herramientas', herramienta FROM fact UNION ALL SELECT 'dim_personal', lower(username) FROM fact),
h AS (SELECT relacion, k, count(*) AS c FROM (SELECT 'dim_clientes' AS relacion, cuit AS k FROM dim_clients UNION ALL SELECT 'dim_herramientas', herramienta FROM tools
  UNION ALL SELECT 'dim_personal', username FROM staff) t GROUP BY 1, 2)
SELECT r.relacion, count(k.relacion) AS filas, count_if(k.relacion IS NOT NULL AND coalesce(k.k, '') = '') AS sin_clave,
  count_if(k.k <> '' AND h.k IS NOT NULL) AS enlazadas, count_if(k.k <> '' AND h.k IS NULL) AS huerfanas,
  count(DISTINCT CASE WHEN k.k <> '' AND h.k IS NULL THEN k.k END) AS claves_huerfanas,
  (SELECT count(*) FROM h x WHERE x.relacion = r.relacion AND x.c > 1) AS claves_repetidas
FROM (VALUES ('dim_clientes'), ('dim_herramientas'), ('dim_personal')) r(relacion)
LEFT JOIN k ON k.relacion = r.relacion LEFT JOIN h ON h.relacion = k.relacion AND h.k = k.k GROUP BY r.relacion
