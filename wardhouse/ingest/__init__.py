"""Ingestion of raw CSV files that may have inconsistent headers, mixed dialects or invalid values.

Files are represented as a table of records with the columns ``file_id``, ``line_no`` and
``raw_text``, so a large file is parsed in parallel. A file's lowest ``line_no`` is its first line.
"""
