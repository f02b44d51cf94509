"""Spark pipelines that load call detail records from CSV exports into a star schema and reports."""

__version__ = "0.1.0"
