SELECT id, iniciado, finalizado,
  CASE WHEN bs AND bf THEN 'ambos' WHEN bs THEN 'iniciado' ELSE 'finalizado' END AS campo
FROM (SELECT id, iniciado, finalizado,
        coalesce(iniciado <> '' AND (CASE WHEN regexp_full_match(iniciado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(iniciado AS TIMESTAMP) END) IS NULL, false) AS bs,
        coalesce(finalizado <> '' AND (CASE WHEN regexp_full_match(finalizado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(finalizado AS TIMESTAMP) END) IS NULL, false) AS bf
      FROM clean_runs) t WHERE bs OR bf
