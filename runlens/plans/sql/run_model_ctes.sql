-- Common table expressions of the run model in DuckDB SQL: cleaned log, staged runs,
-- client dimension, requirements, run fact and expected grid.
clean_runs AS (
  SELECT id, regexp_replace(regexp_replace(username, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS username, regexp_replace(regexp_replace(proceso, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS proceso, regexp_replace(regexp_replace(estado, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS estado, regexp_replace(regexp_replace(iniciado, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS iniciado, regexp_replace(regexp_replace(finalizado, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS finalizado, regexp_replace(regexp_replace(cliente, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS cliente, regexp_replace(regexp_replace(items_count, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS items_count, regexp_replace(regexp_replace(observaciones, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS observaciones
  FROM bot_runs
),
alias_rules AS (
  SELECT regexp_replace(regexp_replace(variante, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS v, min(canonico) AS c
  FROM client_aliases WHERE variante IS NOT NULL GROUP BY 1
),
reg_lookup AS (
  SELECT clave, arg_min(cuit, _pos) AS cuit FROM (
    SELECT upper(regexp_replace(razon_social, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g')) AS clave,
           regexp_replace(replace(replace(RFC, '-', ''), ' ', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS cuit, _pos
    FROM tax_registry) r
  WHERE clave IS NOT NULL AND cuit IS NOT NULL AND cuit <> ''
  GROUP BY clave
),
classified AS (
  SELECT r.*, coalesce(a.c, r.cliente) AS cli,
         CASE WHEN coalesce(a.c, r.cliente) IS NULL OR coalesce(a.c, r.cliente) = ''
                   OR lower(coalesce(a.c, r.cliente)) IN ('no definido', 'nan') THEN 'VACIO'
              WHEN regexp_full_match(coalesce(a.c, r.cliente), '[0-9]{10,11}') THEN 'CUIT'
              ELSE 'NOMBRE' END AS tipo_cliente,
         CASE WHEN regexp_full_match(r.iniciado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(r.iniciado AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_full_match(r.finalizado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(r.finalizado AS TIMESTAMP) END AS f_ts
  FROM clean_runs r LEFT JOIN alias_rules a ON r.cliente = a.v
),
staged AS (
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
  FROM classified k LEFT JOIN reg_lookup l ON k.tipo_cliente = 'NOMBRE' AND upper(k.cli) = l.clave
),
rules AS (
  SELECT regexp_replace(regexp_replace(proceso, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS rk, min(herramienta) AS rt, bool_or(fuera_de_alcance) AS ro
  FROM process_rules WHERE proceso IS NOT NULL GROUP BY 1
),
dc0 AS (
  SELECT _pos, ID_Cliente, coalesce(regexp_replace(replace(replace(Cuit, '-', ''), ' ', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '') AS cuit,
         regexp_replace(Cliente, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS nombre_cliente, regexp_replace(Gerente_responsable, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS gerente_responsable
  FROM survey_clients
),
dc1 AS (SELECT * FROM dc0 QUALIFY row_number() OVER (PARTITION BY ID_Cliente ORDER BY _pos) = 1),
dim_clients AS (
  SELECT _pos, ID_Cliente, cuit, nombre_cliente, gerente_responsable,
         coalesce(regexp_full_match(cuit, '0*[0-9]{1,2}'), false) AS cuit_es_dummy
  FROM dc1 QUALIFY row_number() OVER (PARTITION BY cuit ORDER BY _pos) = 1
),
requirements AS (
  SELECT u.ID_Cliente, coalesce(regexp_replace(replace(replace(c.Cuit, '-', ''), ' ', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '') AS cuit, regexp_replace(u.Cliente, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS nombre_cliente,
         regexp_replace(regexp_replace(u.Herramienta, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), '^ | $', '', 'g') AS herramienta,
         coalesce(upper(regexp_replace(u.Usa_Herramienta, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g')) = 'SI', false) AS usa_herramienta,
         regexp_replace(u.Gerente_responsable, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS gerente_responsable
  FROM survey_usage u LEFT JOIN survey_clients c ON u.ID_Cliente = c.ID_Cliente
),
fact AS (
  SELECT s.id, s.username, s.proceso_original, coalesce(r.rt, s.proceso_original) AS herramienta,
         NOT coalesce(r.ro, false) AS en_relevamiento, s.estado, coalesce(CASE lower(s.estado) WHEN 'correcto' THEN 'Correcto' WHEN 'finalizado' THEN 'Correcto' WHEN 'erróneo' THEN 'Erroneo' WHEN 'erroneo' THEN 'Erroneo' WHEN 'proceso terminado con errores' THEN 'Erroneo' WHEN 'proceso finalizado con errores' THEN 'Erroneo' WHEN '0' THEN 'Erroneo' WHEN 'finalizado con observaciones' THEN 'Con Observaciones' WHEN 'proceso terminado con observaciones' THEN 'Con Observaciones' WHEN 'proceso finalizado con observaciones' THEN 'Con Observaciones' WHEN 'correo no enviado' THEN 'Correo no enviado' END, s.estado) AS estado_normalizado,
         s.iniciado, s.finalizado, s.duracion_segundos, s.tipo_cliente, s.cuit_cliente,
         CASE WHEN dc.cuit IS NOT NULL THEN dc.nombre_cliente ELSE s.cliente_nombre END AS nombre_cliente_canonico,
         dc.gerente_responsable, s.items_count, s.observaciones, s.anio, s.mes, s.semana
  FROM staged s
  LEFT JOIN rules r ON s.proceso_original = r.rk
  LEFT JOIN dim_clients dc ON s.cuit_cliente <> '' AND s.cuit_cliente = dc.cuit
),
months AS (SELECT DISTINCT anio, mes FROM fact WHERE anio IS NOT NULL AND mes IS NOT NULL),
expected AS (
  SELECT q.cuit, q.nombre_cliente, q.herramienta, m.anio, m.mes, CAST(1 AS BIGINT) AS ejecuciones_esperadas
  FROM requirements q CROSS JOIN months m WHERE q.usa_herramienta
)
