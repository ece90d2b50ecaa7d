SELECT DISTINCT ON (id) * FROM clean_runs
