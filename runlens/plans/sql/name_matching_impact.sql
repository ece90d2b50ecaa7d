, cat AS (SELECT nombre_cliente, min(_pos) AS p FROM dim_clients WHERE nombre_cliente IS NOT NULL GROUP BY 1),
ck AS (SELECT array_to_string(list_slice(string_split(regexp_replace(regexp_replace(lower(nombre_cliente), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g'), ' '), 1, 1), ' ') AS k, arg_min(nombre_cliente, p) AS hit FROM cat GROUP BY 1),
nm AS (SELECT DISTINCT cliente FROM clean_runs WHERE cliente IS NOT NULL AND cliente <> ''
       AND lower(cliente) NOT IN ('no definido', 'nan') AND NOT regexp_full_match(cliente, '[0-9]{10,11}')),
matched AS (SELECT nm.cliente,
  CASE WHEN a.c IS NOT NULL THEN a.c WHEN ck.hit IS NOT NULL THEN ck.hit ELSE nm.cliente END AS nombre_resuelto,
  CASE WHEN a.c IS NOT NULL THEN 'alias' WHEN ck.hit IS NOT NULL THEN 'prefijo' ELSE 'ninguno' END AS via
FROM nm LEFT JOIN alias_rules a ON nm.cliente = a.v LEFT JOIN ck ON array_to_string(list_slice(string_split(regexp_replace(regexp_replace(lower(nm.cliente), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g'), ' '), 1, 1), ' ') = ck.k),
classified2 AS (
  SELECT r.*, coalesce(m.nombre_resuelto, a.c, r.cliente) AS cli,
         CASE WHEN coalesce(m.nombre_resuelto, a.c, r.cliente) IS NULL OR coalesce(m.nombre_resuelto, a.c, r.cliente) = ''
                   OR lower(coalesce(m.nombre_resuelto, a.c, r.cliente)) IN ('no definido', 'nan') THEN 'VACIO'
              WHEN regexp_full_match(coalesce(m.nombre_resuelto, a.c, r.cliente), '[0-9]{10,11}') THEN 'CUIT'
              ELSE 'NOMBRE' END AS tipo_cliente,
         CASE WHEN regexp_full_match(r.iniciado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(r.iniciado AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_full_match(r.finalizado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(r.finalizado AS TIMESTAMP) END AS f_ts
  FROM clean_runs r LEFT JOIN matched m ON r.cliente = m.cliente LEFT JOIN alias_rules a ON r.cliente = a.v
),
staged2 AS (
  SELECT k.id, k.username, k.proceso AS proceso_original, k.estado,
         k.s_ts AS iniciado, k.f_ts AS finalizado,
         CASE WHEN (epoch_us(k.f_ts) - epoch_us(k.s_ts)) < 0 THEN 0.0
              ELSE (epoch_us(k.f_ts) - epoch_us(k.s_ts)) / 1e6 END AS duracion_segundos,
         k.tipo_cliente,
         CASE k.tipo_cliente WHEN 'CUIT' THEN k.cli WHEN 'NOMBRE' THEN coalesce(l.cuit, '') ELSE '' END AS cuit_cliente,
         CASE WHEN k.tipo_cliente = 'NOMBRE' THEN k.cli ELSE '' END AS cliente_nombre,
         k.items_count, k.observaciones,
         CAST(year(k.s_ts) AS BIGINT) AS anio, CAST(month(k.s_ts) AS BIGINT) AS mes,
         CAST(weekofyear(k.s_ts) AS BIGINT) AS semana
  FROM classified2 k LEFT JOIN reg_lookup l ON k.tipo_cliente = 'NOMBRE' AND upper(k.cli) = l.clave
),
fact2 AS (
  SELECT s.id, s.username, s.proceso_original, coalesce(r.rt, s.proceso_original) AS herramienta,
         NOT coalesce(r.ro, false) AS en_relevamiento, s.estado, coalesce(CASE lower(s.estado) WHEN 'correcto' THEN 'Correcto' WHEN 'finalizado' THEN 'Correcto' WHEN 'erróneo' THEN 'Erroneo' WHEN 'erroneo' THEN 'Erroneo' WHEN 'proceso terminado con errores' THEN 'Erroneo' WHEN 'proceso finalizado con errores' THEN 'Erroneo' WHEN '0' THEN 'Erroneo' WHEN 'finalizado con observaciones' THEN 'Con Observaciones' WHEN 'proceso terminado con observaciones' THEN 'Con Observaciones' WHEN 'proceso finalizado con observaciones' THEN 'Con Observaciones' WHEN 'correo no enviado' THEN 'Correo no enviado' END, s.estado) AS estado_normalizado,
         s.iniciado, s.finalizado, s.duracion_segundos, s.tipo_cliente, s.cuit_cliente,
         CASE WHEN dc.cuit IS NOT NULL THEN dc.nombre_cliente ELSE s.cliente_nombre END AS nombre_cliente_canonico,
         dc.gerente_responsable, s.items_count, s.observaciones, s.anio, s.mes, s.semana
  FROM staged2 s
  LEFT JOIN rules r ON s.proceso_original = r.rk
  LEFT JOIN dim_clients dc ON s.cuit_cliente <> '' AND s.cuit_cliente = dc.cuit
),
e AS (SELECT nombre_cliente, herramienta, anio, mes, CAST(sum(ejecuciones_esperadas) AS BIGINT) AS esperadas FROM expected GROUP BY 1, 2, 3, 4),
x AS (SELECT nombre_cliente_canonico AS n, herramienta AS h, anio, mes, count(*) AS k FROM fact WHERE coalesce(estado_normalizado = 'Correcto', false) GROUP BY 1, 2, 3, 4),
y AS (SELECT nombre_cliente_canonico AS n, herramienta AS h, anio, mes, count(*) AS k FROM fact2 WHERE coalesce(estado_normalizado = 'Correcto', false) GROUP BY 1, 2, 3, 4)
SELECT e.nombre_cliente, e.herramienta, e.anio, e.mes, e.esperadas, coalesce(x.k, 0) AS exitosas_antes, coalesce(y.k, 0) AS exitosas_despues
FROM e LEFT JOIN x ON e.nombre_cliente = x.n AND e.herramienta = x.h AND e.anio = x.anio AND e.mes = x.mes
LEFT JOIN y ON e.nombre_cliente = y.n AND e.herramienta = y.h AND e.anio = y.anio AND e.mes = y.mes
