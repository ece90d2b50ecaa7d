, staff AS (
  SELECT username, Linea, Sublinea FROM (
    SELECT lower(split_part(regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '@', 1)) AS username, Linea, Sublinea, _pos
    FROM staff_roster WHERE e_mail IS NOT NULL AND regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') <> '') t
  QUALIFY row_number() OVER (PARTITION BY username ORDER BY _pos) = 1)
SELECT s.Linea, s.Sublinea, f.anio, f.mes, CAST(count(*) AS BIGINT) AS total, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Correcto', false), false)) AS BIGINT) AS exitosas, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Erroneo', false), false)) AS BIGINT) AS erroneas,
  coalesce(count_if(coalesce(estado_normalizado = 'Correcto', false)) * 1.0 / nullif(count(*), 0) * 100, 0) AS tasa_exito,
  CAST(count(DISTINCT coalesce(f.nombre_cliente_canonico, '')) AS BIGINT) AS clientes
FROM fact f LEFT JOIN staff s ON lower(f.username) = s.username GROUP BY 1, 2, 3, 4
