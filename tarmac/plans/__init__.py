"""End-to-end jobs. Each ``run_*`` function takes ``(spark, data_dir)``, reads the
stored tables of that folder and returns the job's result as a DataFrame."""
