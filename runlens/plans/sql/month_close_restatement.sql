, v AS (SELECT DISTINCT id, cambio, cambiado, date_trunc('month', iniciado) AS m,
  CASE estado WHEN 0 THEN 'Correcto' WHEN 1 THEN 'Erroneo' WHEN 2 THEN 'Erroneo' ELSE CAST(estado AS VARCHAR) END AS s FROM run_versions),
closes AS (SELECT DISTINCT m AS month FROM v WHERE m IS NOT NULL),
before AS (SELECT month, id, m, s FROM closes JOIN v ON cambiado < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY cambiado DESC, cambio DESC) = 1),
now AS (SELECT m AS month, id, s FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY cambiado DESC, cambio DESC) = 1),
both_states AS (SELECT coalesce(b.month, n.month) AS month, b.id AS b_id, b.s AS b, n.id AS n_id, n.s AS n
  FROM (SELECT * FROM before WHERE m = month) b FULL JOIN (SELECT * FROM now WHERE month IS NOT NULL) n ON b.month = n.month AND b.id = n.id)
SELECT year(month) AS anio, month(month) AS mes, count(b_id), count_if(b = 'Correcto'), count_if(b = 'Erroneo'),
  count(n_id), count_if(n = 'Correcto'), count_if(n = 'Erroneo'),
  count_if(b_id IS NULL OR n_id IS NULL OR b IS DISTINCT FROM n)
FROM both_states GROUP BY month
