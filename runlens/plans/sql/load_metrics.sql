SELECT CAST(count(*) AS BIGINT) AS filas, CAST(count(DISTINCT herramienta) AS BIGINT) AS herramientas,
  CAST(count_if(coalesce(cuit_cliente <> '', false)) AS BIGINT) AS con_cuit, CAST(count_if(coalesce(en_relevamiento, false)) AS BIGINT) AS en_relevamiento,
  CASE WHEN count(*) > 0 THEN count_if(en_relevamiento) * 1.0 / count(*) * 100 END AS pct_en_relevamiento
FROM fact
