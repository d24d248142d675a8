"""Ingest CSV files, upsert them into typed tables and publish filtered views with Spark."""

__version__ = "0.1.0"
