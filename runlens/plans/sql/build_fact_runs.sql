SELECT id, username, proceso_original, herramienta, en_relevamiento, estado, estado_normalizado, iniciado, finalizado, duracion_segundos, tipo_cliente, cuit_cliente, nombre_cliente_canonico, gerente_responsable, items_count, observaciones, anio, mes, semana FROM fact
