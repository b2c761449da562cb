"""Batch and streaming analytics over visitor-arrival records, built on PySpark."""

__version__ = "0.1.0"
