"""Ingestion, history, monitoring and privacy jobs for member rosters that clients deliver as CSV files."""

__version__ = "0.1.0"
