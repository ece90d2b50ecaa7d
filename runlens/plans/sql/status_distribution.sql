SELECT estado_normalizado, CAST(count(*) AS BIGINT) AS n,
  round_even((count(*) * 1.0 / (SELECT count(*) FROM fact) * 100) * 10, 0) / 10 AS pct
FROM fact GROUP BY 1
