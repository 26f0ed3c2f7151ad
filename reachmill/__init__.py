"""Demographic ad audiences on Spark: labels, models, thresholds and publication."""

__version__ = "0.1.0"
