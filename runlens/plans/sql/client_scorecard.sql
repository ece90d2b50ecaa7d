SELECT nombre_cliente_canonico,
  CASE WHEN count(DISTINCT gerente_responsable) = 1 THEN min(gerente_responsable) END AS gerente_responsable,
  CAST(count(*) AS BIGINT) AS total, count(*) * 1.0 / (SELECT count(*) FROM fact) * 100 AS share,
  CAST(count_if(coalesce(coalesce(estado_normalizado = 'Correcto', false), false)) AS BIGINT) AS exitosas, count_if(coalesce(estado_normalizado = 'Correcto', false)) * 1.0 / count(*) * 100 AS tasa_exito
FROM fact WHERE nombre_cliente_canonico IS NOT NULL AND nombre_cliente_canonico <> ''
GROUP BY 1 ORDER BY total DESC, nombre_cliente_canonico LIMIT 15
