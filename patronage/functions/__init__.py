"""Spark SQL expression builders shared across jobs."""
