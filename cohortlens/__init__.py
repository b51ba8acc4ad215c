"""Cohort analytics for credit-card portfolios on Apache Spark."""

__version__ = "0.1.0"
