, runs AS (SELECT DISTINCT ON (id) id, proceso_original AS p, nombre_cliente_canonico AS c, iniciado AS t, estado_normalizado AS s FROM fact
  WHERE iniciado IS NOT NULL AND proceso_original IS NOT NULL AND nombre_cliente_canonico IS NOT NULL),
firsts AS (SELECT p, c, t, min(id) AS id FROM runs WHERE s = 'Correcto' GROUP BY ALL)
SELECT e.id, e.p AS proceso_original, e.c AS nombre_cliente_canonico, e.t AS iniciado, f.id AS id_exito, f.t AS exito
FROM runs e ASOF LEFT JOIN firsts f ON e.p = f.p AND e.c = f.c AND e.t < f.t WHERE e.s = 'Erroneo'
