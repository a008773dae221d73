"""Persistence, validation and resumption of multi-stage jobs."""
