"""Chunkyard: Spark jobs that convert raw data lake CSV uploads into validated, chunked Parquet."""

__version__ = "0.1.0"
