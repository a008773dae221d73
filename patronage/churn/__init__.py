"""Subscriber churn prediction, explanations and retention offer ranking."""
