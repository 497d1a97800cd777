"""Named queries over a data directory containing one ``<table>.parquet`` per input table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also accept an
``output_dir``, which defaults to shared scratch space that lasts for the lifetime of the application.
Each module has a companion ``<module>_sql`` with DuckDB SQL for the exact queries, used as a test reference.
"""
