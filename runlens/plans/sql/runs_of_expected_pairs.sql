SELECT id, username, proceso_original, herramienta, en_relevamiento, estado, estado_normalizado, iniciado, finalizado, duracion_segundos, tipo_cliente, cuit_cliente, nombre_cliente_canonico, gerente_responsable, items_count, observaciones, anio, mes, semana FROM fact f
WHERE EXISTS (SELECT 1 FROM expected e WHERE e.herramienta IS NOT DISTINCT FROM f.herramienta
              AND e.nombre_cliente IS NOT DISTINCT FROM f.nombre_cliente_canonico)
