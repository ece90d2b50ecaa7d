SELECT 'ID_Cliente' AS clave, CAST(ID_Cliente AS VARCHAR) AS valor, CAST(count(*) AS BIGINT) AS n
FROM survey_clients WHERE ID_Cliente IS NOT NULL GROUP BY ID_Cliente HAVING count(*) > 1
UNION ALL
SELECT 'cuit' AS clave, cuit AS valor, CAST(count(*) AS BIGINT) AS n FROM (SELECT coalesce(regexp_replace(replace(replace(Cuit, '-', ''), ' ', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '') AS cuit FROM survey_clients) t
GROUP BY cuit HAVING count(*) > 1
