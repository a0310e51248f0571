"""Marketplace analytics on Spark: warehouse loads, commerce reports, review harvesting and sentiment models."""

__version__ = "0.1.0"
