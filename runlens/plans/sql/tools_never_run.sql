SELECT herramienta, CAST(count(DISTINCT nombre_cliente) AS BIGINT) AS clientes FROM requirements r
WHERE usa_herramienta AND herramienta IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.en_relevamiento AND f.herramienta = r.herramienta)
GROUP BY 1
