"""Enrollment and dropout analytics on Spark: from raw registrar files to a warehouse and its reports."""

__version__ = "0.1.0"
