, staff AS (SELECT username, e_mail, Linea, Sublinea FROM (
  SELECT lower(split_part(regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '@', 1)) AS username, regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS e_mail, Linea, Sublinea, _pos
  FROM staff_roster WHERE e_mail IS NOT NULL AND regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') <> '') t
QUALIFY row_number() OVER (PARTITION BY username ORDER BY _pos) = 1),
lines AS (SELECT DISTINCT Linea FROM staff UNION SELECT NULL),
mo AS (SELECT anio, mes, CAST(sum(ejecuciones_esperadas) AS BIGINT) AS esperadas FROM expected GROUP BY 1, 2),
d AS (SELECT s.Linea, f.anio, f.mes, count(*) AS k FROM fact f LEFT JOIN staff s ON lower(f.username) = s.username
  WHERE coalesce(estado_normalizado = 'Correcto', false) AND EXISTS (SELECT 1 FROM expected e WHERE e.nombre_cliente = f.nombre_cliente_canonico AND e.herramienta = f.herramienta AND e.anio = f.anio AND e.mes = f.mes)
  GROUP BY 1, 2, 3)
SELECT l.Linea, mo.anio, mo.mes, mo.esperadas, coalesce(d.k, 0) AS exitosas, coalesce(d.k, 0) * 100.0 / mo.esperadas AS cumplimiento
FROM mo CROSS JOIN lines l LEFT JOIN d ON d.Linea IS NOT DISTINCT FROM l.Linea AND d.anio = mo.anio AND d.mes = mo.mes
