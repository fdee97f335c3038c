"""Data quality reports covering every layer from the raw tables to the loaded facts.

Each report is read-only, takes ``(spark, folder)`` and returns a DataFrame.
"""
