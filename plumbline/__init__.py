"""Spark data pipelines that support a deployed property-price model."""

__version__ = "0.1.0"
