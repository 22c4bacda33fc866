"""Predefined queries over the data lake tables.

Each query takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per table,
and returns a DataFrame. ``data_dir`` is read-only: queries that write data use a new directory
under ``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, an equivalent DuckDB
statement is defined next to the query, and the tests compare the two.
"""
