"""Runnable queries and jobs. Every query function takes ``(spark, data_dir)``, reads the stored
tables of ``data_dir`` and returns a DataFrame."""
