"""Readers and writers for raw CSV and Parquet sources and for warehouse Parquet tables."""
