SELECT p.nombre_cliente, p.herramienta, l.u AS ultima_exitosa,
  CAST(date_diff('day', CAST(l.u AS DATE), CAST((SELECT max(iniciado) FROM fact) AS DATE)) AS BIGINT) AS dias
FROM (SELECT DISTINCT nombre_cliente, herramienta FROM requirements WHERE usa_herramienta) p
LEFT JOIN (SELECT nombre_cliente_canonico AS n, herramienta AS h, max(iniciado) AS u FROM fact WHERE coalesce(estado_normalizado = 'Correcto', false) GROUP BY 1, 2) l
  ON p.nombre_cliente = l.n AND p.herramienta = l.h
