"""Batch and streaming flight-delay and weather analytics on PySpark."""

__version__ = "0.1.0"
