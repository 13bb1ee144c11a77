"""Spark data pipelines for an online shop: ingestion, a star schema, data quality checks, reports and models."""

__version__ = "0.1.0"
