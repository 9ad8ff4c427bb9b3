"""Marketplace analytics on Spark: ingestion, a star schema, data checks, reports and models."""

__version__ = "0.1.0"
