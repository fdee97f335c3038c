"""Spark ML models trained on the star schema.

Each job takes ``(spark, folder)`` like a report, trains on the facts before a cutoff date and
scores the rest. The model is saved to ``model_path``, which must not already exist, or to a scratch
folder by default. Scoring always uses the saved model.
"""
