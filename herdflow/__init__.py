"""Dairy-herd telemetry on Spark: ingestion, health features, clustering and predictions."""

__version__ = "0.1.0"
