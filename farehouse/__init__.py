"""Farehouse: a PySpark lakehouse for taxi and for-hire trip records."""

__version__ = "0.1.0"
