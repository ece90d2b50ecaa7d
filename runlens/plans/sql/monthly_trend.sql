SELECT anio, mes,
  CASE WHEN mes BETWEEN 1 AND 12 THEN ['01-Ene','02-Feb','03-Mar','04-Abr','05-May','06-Jun','07-Jul','08-Ago','09-Sep','10-Oct','11-Nov','12-Dic'][mes] ELSE 'Sin fecha' END AS nombre_mes,
  CAST(count(*) AS BIGINT) AS total, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Correcto', false), false)) AS BIGINT) AS correctas, CAST(count_if(coalesce(coalesce(estado_normalizado = 'Erroneo', false), false)) AS BIGINT) AS erroneas,
  CAST(count_if(coalesce(estado_normalizado = 'Con Observaciones', false)) AS BIGINT) AS con_observaciones,
  CAST(count_if(coalesce(estado_normalizado = 'Correo no enviado', false)) AS BIGINT) AS correo_no_enviado,
  CAST(count(*) - count_if(estado_normalizado IN ('Correcto', 'Erroneo', 'Con Observaciones', 'Correo no enviado')) AS BIGINT) AS otros,
  count_if(coalesce(estado_normalizado = 'Correcto', false)) * 1.0 / count(*) * 100 AS tasa_exito
FROM fact GROUP BY anio, mes
