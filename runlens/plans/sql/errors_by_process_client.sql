SELECT proceso_original, nombre_cliente_canonico, CAST(count(*) AS BIGINT) AS errores FROM fact
WHERE coalesce(estado_normalizado = 'Erroneo', false) AND proceso_original IS NOT NULL AND nombre_cliente_canonico IS NOT NULL GROUP BY 1, 2
