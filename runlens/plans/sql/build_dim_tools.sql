SELECT herramienta, bool_or(f) AS en_relevamiento FROM (
  SELECT herramienta, true AS f FROM requirements
  UNION ALL SELECT herramienta, false AS f FROM fact WHERE NOT en_relevamiento) t
WHERE herramienta IS NOT NULL GROUP BY herramienta
