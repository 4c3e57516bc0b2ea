"""Spark pipeline for daily cinema listings: raw JSON to bronze and silver tables, plus downstream analytics."""

__version__ = "0.1.0"
