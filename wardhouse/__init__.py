"""Wardhouse: a layered warehouse for hospital records, built on PySpark."""

__version__ = "0.1.0"
