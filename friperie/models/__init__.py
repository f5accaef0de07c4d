"""Spark MLlib models trained on listings.

Each model is evaluated against a baseline on a holdout set and can be reloaded to score new rows.
"""
