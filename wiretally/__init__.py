"""Ingestion and analysis of network sensor logs on Spark."""

__version__ = "0.1.0"
