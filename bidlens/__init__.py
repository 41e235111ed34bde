"""Extraction, cleaning, red flags and market analytics for public tenders, on Spark."""

__version__ = "0.1.0"
