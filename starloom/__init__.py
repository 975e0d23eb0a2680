"""Starloom: a PySpark data warehouse for product reviews, from raw CSV ingestion to reports."""

__version__ = "0.1.0"
