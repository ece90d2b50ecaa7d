SELECT herramienta, anio, mes,
  CAST(coalesce(sum(CASE WHEN v THEN CAST(regexp_extract(s, '^([0-9]+)', 1) AS HUGEINT) END), 0) AS BIGINT) AS items,
  CAST(count_if(coalesce(v, false)) AS BIGINT) AS con_items, CAST(count_if(coalesce(NOT v, false)) AS BIGINT) AS sin_items
FROM (SELECT herramienta, anio, mes, regexp_replace(items_count, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS s,
        coalesce(regexp_full_match(regexp_replace(items_count, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '[0-9]+(\.0+)?'), false) AS v FROM fact) t
GROUP BY 1, 2, 3
