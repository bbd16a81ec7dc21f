"""Scalable statistical analysis of student data on Spark."""

__version__ = "0.1.0"
