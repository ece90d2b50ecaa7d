, staff AS (
  SELECT username, Linea, Sublinea FROM (
    SELECT lower(split_part(regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '@', 1)) AS username, Linea, Sublinea, _pos
    FROM staff_roster WHERE e_mail IS NOT NULL AND regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') <> '') t
  QUALIFY row_number() OVER (PARTITION BY username ORDER BY _pos) = 1)
SELECT g.username, s.Linea, s.Sublinea, g.total, g.exitosas, g.exitosas * 1.0 / g.total * 100 AS tasa_exito
FROM (SELECT lower(username) AS username, CAST(count(*) AS BIGINT) AS total, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Correcto', false), false)) AS BIGINT) AS exitosas FROM fact GROUP BY 1) g
LEFT JOIN staff s ON g.username = s.username
