"""Reports and jobs.  Each public query is a function of (spark, data_dir)."""
