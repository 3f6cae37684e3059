"""Marketplace analytics on PySpark: from raw exports to a warehouse, reports and models."""

__version__ = "0.1.0"
