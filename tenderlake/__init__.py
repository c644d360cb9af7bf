"""Spark jobs that build Bronze, Silver and Gold layers for public-procurement notices."""

__version__ = "0.1.0"
