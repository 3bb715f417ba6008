"""A baseball warehouse on Spark: loads, season-to-date facts, audits, reports and models."""

__version__ = "0.1.0"
