"""Operational analytics on Apache Spark: from raw CSV exports to reports, dashboards and models."""

__version__ = "0.1.0"
