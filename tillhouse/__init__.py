"""Tillhouse: an online retailer's lakehouse, quality checks and reports on Apache Spark."""

__version__ = "0.1.0"
