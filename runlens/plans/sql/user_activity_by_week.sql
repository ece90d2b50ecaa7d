SELECT lower(username) AS username, CAST(isoyear(iniciado) AS BIGINT) AS anio_iso,
  CAST(weekofyear(iniciado) AS BIGINT) AS semana, CAST(count(*) AS BIGINT) AS total, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Correcto', false), false)) AS BIGINT) AS exitosas,
  CAST(count(DISTINCT proceso_original) AS BIGINT) AS procesos
FROM fact WHERE iniciado IS NOT NULL GROUP BY 1, 2, 3
