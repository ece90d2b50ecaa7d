SELECT proceso, CAST(count(*) AS BIGINT) AS ejecuciones, min(CASE WHEN regexp_full_match(iniciado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(iniciado AS TIMESTAMP) END) AS primera, max(CASE WHEN regexp_full_match(iniciado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(iniciado AS TIMESTAMP) END) AS ultima
FROM clean_runs WHERE proceso IS NOT NULL AND proceso NOT IN (SELECT rk FROM rules WHERE rk IS NOT NULL)
GROUP BY proceso
