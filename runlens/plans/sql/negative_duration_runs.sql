SELECT proceso, CAST(count(*) AS BIGINT) AS ejecuciones, max((epoch_us(s) - epoch_us(f)) / 1e6) AS peor FROM (
  SELECT DISTINCT ON (id) id, proceso, CASE WHEN regexp_full_match(iniciado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(iniciado AS TIMESTAMP) END AS s, CASE WHEN regexp_full_match(finalizado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(finalizado AS TIMESTAMP) END AS f FROM clean_runs) t
WHERE f < s GROUP BY proceso
