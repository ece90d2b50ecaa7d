, newest AS (SELECT id, username, proceso,
        coalesce(CASE estado WHEN 0 THEN 'Correcto' WHEN 1 THEN 'Proceso finalizado con errores' WHEN 2 THEN 'Erróneo' END, CAST(estado AS VARCHAR)) AS estado,
        iniciado, finalizado, cliente, CAST(items_count AS VARCHAR) AS items_count, observaciones
  FROM run_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY cambiado DESC, cambio DESC) = 1),
lg AS (SELECT DISTINCT ON (id) id, username, proceso, estado, CASE WHEN regexp_full_match(iniciado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(iniciado AS TIMESTAMP) END AS iniciado, CASE WHEN regexp_full_match(finalizado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(finalizado AS TIMESTAMP) END AS finalizado,
        cliente, items_count, observaciones FROM clean_runs)
SELECT * FROM newest UNION ALL SELECT * FROM lg WHERE id NOT IN (SELECT id FROM newest)
