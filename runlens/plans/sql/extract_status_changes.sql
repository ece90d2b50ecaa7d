, lg AS (SELECT DISTINCT ON (id) id, coalesce(CASE lower(estado) WHEN 'correcto' THEN 'Correcto' WHEN 'finalizado' THEN 'Correcto' WHEN 'erróneo' THEN 'Erroneo' WHEN 'erroneo' THEN 'Erroneo' WHEN 'proceso terminado con errores' THEN 'Erroneo' WHEN 'proceso finalizado con errores' THEN 'Erroneo' WHEN '0' THEN 'Erroneo' WHEN 'finalizado con observaciones' THEN 'Con Observaciones' WHEN 'proceso terminado con observaciones' THEN 'Con Observaciones' WHEN 'proceso finalizado con observaciones' THEN 'Con Observaciones' WHEN 'correo no enviado' THEN 'Correo no enviado' END, estado) AS estado_log, CASE WHEN regexp_full_match(iniciado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(iniciado AS TIMESTAMP) END AS iniciado_log,
        CASE WHEN regexp_full_match(finalizado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(finalizado AS TIMESTAMP) END AS finalizado_log FROM clean_runs),
ex AS (SELECT id, coalesce(CASE lower(coalesce(CASE estado WHEN 0 THEN 'Correcto' WHEN 1 THEN 'Proceso finalizado con errores' WHEN 2 THEN 'Erróneo' END, CAST(estado AS VARCHAR))) WHEN 'correcto' THEN 'Correcto' WHEN 'finalizado' THEN 'Correcto' WHEN 'erróneo' THEN 'Erroneo' WHEN 'erroneo' THEN 'Erroneo' WHEN 'proceso terminado con errores' THEN 'Erroneo' WHEN 'proceso finalizado con errores' THEN 'Erroneo' WHEN '0' THEN 'Erroneo' WHEN 'finalizado con observaciones' THEN 'Con Observaciones' WHEN 'proceso terminado con observaciones' THEN 'Con Observaciones' WHEN 'proceso finalizado con observaciones' THEN 'Con Observaciones' WHEN 'correo no enviado' THEN 'Correo no enviado' END, coalesce(CASE estado WHEN 0 THEN 'Correcto' WHEN 1 THEN 'Proceso finalizado con errores' WHEN 2 THEN 'Erróneo' END, CAST(estado AS VARCHAR))) AS estado_extract,
        iniciado AS iniciado_extract, finalizado AS finalizado_extract FROM run_extract)
SELECT lg.id, estado_log, estado_extract, iniciado_log, iniciado_extract, finalizado_log, finalizado_extract
FROM lg JOIN ex ON lg.id = ex.id
WHERE estado_log IS DISTINCT FROM estado_extract OR iniciado_log IS DISTINCT FROM iniciado_extract
   OR finalizado_log IS DISTINCT FROM finalizado_extract
