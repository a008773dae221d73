"""Evaluation, decision analysis and monitoring for predicted probabilities.

The operators take *cases*: rows with a unique ``case_id``, a ``score`` in [0, 1] and an ``outcome``
of 0 or 1. Cases can come from an external model's audit log or from this library's own models.
"""
