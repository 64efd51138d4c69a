"""Ingestion, price series, volume reports and monitoring for a crude-oil exchange, on Spark."""

__version__ = "0.1.0"
