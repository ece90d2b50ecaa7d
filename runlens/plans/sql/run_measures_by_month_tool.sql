SELECT anio, mes, herramienta, CAST(count(*) AS BIGINT) AS total, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Correcto', false), false)) AS BIGINT) AS exitosas, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Erroneo', false), false)) AS BIGINT) AS erroneas,
  coalesce(count_if(coalesce(estado_normalizado = 'Correcto', false)) * 1.0 / nullif(count(*), 0) * 100, 0) AS tasa_exito,
  CAST(count(DISTINCT coalesce(nombre_cliente_canonico, '')) AS BIGINT) AS clientes
FROM fact GROUP BY 1, 2, 3
