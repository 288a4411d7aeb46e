"""End-to-end jobs over named tables.

Each public job takes ``(spark, data_dir)`` – ``data_dir`` is the folder that
holds the input tables as ``<name>.parquet`` – and returns a DataFrame.
"""
