"""Runnable jobs and reports.  Each public query function takes ``(spark, tables_dir)`` where
``tables_dir`` holds the project's tables as ``<name>.parquet``, and returns a DataFrame."""
