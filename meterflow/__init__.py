"""Ingestion, enrichment, monitoring and analysis of smart-meter telemetry on Apache Spark."""

__version__ = "0.1.0"
