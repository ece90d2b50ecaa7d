, pr AS (SELECT DISTINCT upper(regexp_replace(razon_social, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g')) AS clave,
        regexp_replace(replace(replace(RFC, '-', ''), ' ', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS cuit FROM tax_registry),
c AS (SELECT clave, CAST(count(*) AS BIGINT) AS n_cuits, list_sort(list(cuit)) AS cuits FROM pr
      WHERE clave IS NOT NULL AND cuit IS NOT NULL AND cuit <> '' GROUP BY clave HAVING count(*) > 1)
SELECT c.clave, c.n_cuits, l.cuit AS cuit_elegido, c.cuits FROM c LEFT JOIN reg_lookup l ON c.clave = l.clave
