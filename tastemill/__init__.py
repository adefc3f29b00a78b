"""Ratings warehouse, cohort analytics and collaborative filtering on Apache Spark."""

__version__ = "0.1.0"
