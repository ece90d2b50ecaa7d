SELECT cliente_nombre, CAST(count(*) AS BIGINT) AS ejecuciones, bool_or(cuit_cliente <> '') AS resuelto
FROM staged WHERE tipo_cliente = 'NOMBRE' GROUP BY 1
