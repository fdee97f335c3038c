"""Reports on the star schema.

Each report takes ``(spark, folder)`` and returns a DataFrame. The folder contains either a loaded
warehouse or the raw Parquet tables, from which the same facts and dimensions are derived on the fly.
"""
