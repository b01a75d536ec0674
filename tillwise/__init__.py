"""Retail invoice analytics on Spark: cleaning, a star schema, reports, streaming and models."""

__version__ = "0.1.0"
