SELECT columna, valor, CAST(count(*) AS BIGINT) AS n,
  round_even((count(*) * 1.0 / (SELECT count(*) FROM fact) * 100) * 10, 0) / 10 AS pct
FROM (
  SELECT 'username' AS columna, CAST(username AS VARCHAR) AS valor FROM fact
  UNION ALL SELECT 'proceso_original' AS columna, CAST(proceso_original AS VARCHAR) AS valor FROM fact
  UNION ALL SELECT 'herramienta' AS columna, CAST(herramienta AS VARCHAR) AS valor FROM fact
  UNION ALL SELECT 'en_relevamiento' AS columna, CASE WHEN en_relevamiento THEN 'True' WHEN NOT en_relevamiento THEN 'False' END AS valor FROM fact
  UNION ALL SELECT 'estado' AS columna, CAST(estado AS VARCHAR) AS valor FROM fact
  UNION ALL SELECT 'estado_normalizado' AS columna, CAST(estado_normalizado AS VARCHAR) AS valor FROM fact
  UNION ALL SELECT 'tipo_cliente' AS columna, CAST(tipo_cliente AS VARCHAR) AS valor FROM fact
  UNION ALL SELECT 'gerente_responsable' AS columna, CAST(gerente_responsable AS VARCHAR) AS valor FROM fact
  UNION ALL SELECT 'anio' AS columna, CAST(anio AS VARCHAR) AS valor FROM fact
  UNION ALL SELECT 'mes' AS columna, CAST(mes AS VARCHAR) AS valor FROM fact
  UNION ALL SELECT 'semana' AS columna, CAST(semana AS VARCHAR) AS valor FROM fact
)
GROUP BY ALL
