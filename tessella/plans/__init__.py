"""End-to-end jobs. Each ``*_job(spark, tables_dir)`` reads the named tables and returns a DataFrame."""
