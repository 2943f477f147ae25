"""Predefined jobs that run against a directory of the service's tables.

Each job takes ``(spark, sf_dir)``, where ``sf_dir`` contains the source files (e.g. ``swipe_lake.parquet``), and
returns a DataFrame. Any data a job writes goes to a new location under ``spark.checkpoint.dir``. Streaming jobs
consume their full input table in chunks, stopping and restarting from their checkpoint after each one.

Constants ending in ``_SQL`` are independent reference queries, written in DuckDB SQL for a UTC session. The tests
compare each job's output with its reference query.
"""
