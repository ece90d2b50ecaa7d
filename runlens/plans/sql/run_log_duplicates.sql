SELECT id, CAST(count(*) AS BIGINT) AS copias FROM bot_runs GROUP BY id HAVING count(*) > 1
