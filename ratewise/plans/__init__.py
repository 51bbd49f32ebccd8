"""Registered queries over the review-site tables.

Every query is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` and returns a lazy plan; nothing is collected unless a
step needs a bounded scalar (a mean, a threshold, a few model coefficients).
"""
