, r AS (SELECT DISTINCT ON (id) id, lower(username) AS u, iniciado, finalizado FROM staged
  WHERE iniciado IS NOT NULL AND username IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(iniciado) OVER w IS NULL OR epoch_us(iniciado) - epoch_us(lag(iniciado) OVER w) >= 1800000000
      THEN 1 ELSE 0 END AS nw FROM r WINDOW w AS (PARTITION BY u ORDER BY iniciado, id)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY u ORDER BY iniciado, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT u AS username, min(iniciado) AS inicio, greatest(max(iniciado), coalesce(max(finalizado), max(iniciado))) AS fin,
  CAST(count(*) AS BIGINT) AS ejecuciones FROM s GROUP BY u, sid
