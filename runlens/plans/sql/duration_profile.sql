SELECT CAST(count(d) AS BIGINT) AS n, avg(d) AS media,
  CASE WHEN count(d) >= 2 THEN stddev_samp(d) END AS desvio, min(d) AS minimo,
  quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.75) AS p75, max(d) AS maximo
FROM (SELECT duracion_segundos AS d FROM staged WHERE duracion_segundos > 0) t
