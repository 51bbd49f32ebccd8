"""Reusable DataFrame operators and estimators."""
