SELECT mes,
  CASE WHEN mes BETWEEN 1 AND 12 THEN ['01-Ene','02-Feb','03-Mar','04-Abr','05-May','06-Jun','07-Jul','08-Ago','09-Sep','10-Oct','11-Nov','12-Dic'][mes] ELSE 'Sin fecha' END AS nombre_mes,
  CAST(CASE WHEN mes BETWEEN 1 AND 12 THEN mes ELSE 0 END AS BIGINT) AS orden
FROM (SELECT DISTINCT mes FROM staged) t
