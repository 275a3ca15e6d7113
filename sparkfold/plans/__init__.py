"""Runnable jobs: each takes ``(spark, folder)`` and returns its result DataFrame.

``folder`` holds the workload's tables as ``<name>.parquet``. Reference SQL
constants beside a job state its result over the same tables, registered as
views under their table names, for comparison in tests.
"""
