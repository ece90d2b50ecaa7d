SELECT * FROM clean_runs
