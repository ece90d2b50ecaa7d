SELECT e.cuit, e.nombre_cliente, e.herramienta, e.anio, e.mes,
  CAST(coalesce(f.frecuencia_mensual, 1) AS BIGINT) AS ejecuciones_esperadas
FROM expected e LEFT JOIN tool_frequency f ON e.herramienta = f.herramienta
