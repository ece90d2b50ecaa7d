SELECT gerente_responsable, herramienta, CAST(count(*) AS BIGINT) AS total, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Correcto', false), false)) AS BIGINT) AS exitosas FROM fact GROUP BY 1, 2
