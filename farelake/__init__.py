"""Fare-card tap warehouse and transit analytics on Apache Spark."""

__version__ = "0.2.0"
