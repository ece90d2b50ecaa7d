, r AS (SELECT DISTINCT ON (id) id, CASE WHEN regexp_full_match(iniciado, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(iniciado AS TIMESTAMP) END AS s FROM clean_runs),
m AS (SELECT id, s, max(s) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM r WHERE s IS NOT NULL)
SELECT id, s AS iniciado, (epoch_us(pm) - epoch_us(s)) / 1e6 AS retraso FROM m WHERE pm > s
