"""Runnable jobs: functions of ``(spark, tables_dir)`` that read a folder of
stored tables and return a result DataFrame. SQL constants beside them
state the same results for DuckDB and serve as tests."""
