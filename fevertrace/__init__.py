"""Spark audits, studies and models for case, weather, search and text data."""

__version__ = "0.1.0"
