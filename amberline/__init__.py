"""Operational-risk reporting on Spark: key risk indicators, scores, exceptions and data quality."""

__version__ = "0.1.0"
