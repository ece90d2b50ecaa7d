, r AS (SELECT DISTINCT ON (id) id, iniciado AS s, finalizado AS f FROM staged
  WHERE iniciado IS NOT NULL AND finalizado IS NOT NULL AND finalizado >= iniciado),
d AS (SELECT DISTINCT CAST(s AS DATE) AS d FROM r),
c AS (SELECT s AS t FROM r UNION SELECT CAST(d AS TIMESTAMP) FROM d),
v AS (SELECT c.t, (SELECT count(*) FROM r WHERE (r.s <= c.t AND c.t < r.f) OR (r.s = r.f AND r.s = c.t)) AS n FROM c)
SELECT CAST(t AS DATE) AS fecha, CAST(max(n) AS BIGINT) AS pico, arg_min(t, (-n, t)) AS momento
FROM v WHERE CAST(t AS DATE) IN (SELECT d FROM d) GROUP BY 1
