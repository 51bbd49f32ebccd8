"""ratewise: recommendation and review analytics as Spark DataFrame jobs.

Sub-packages:

* ``functions``  column expressions shared by many jobs (hashing, tokens, dates, stems)
* ``sources``    readers that turn raw line tables and HTML pages into typed rows, and writers
* ``operators``  reusable DataFrame operators and estimators (stats, splits, similarity, models)
* ``plans``      the registered queries: each reads the review-site tables from a folder
* ``streaming``  incremental jobs over the review log (running statistics, upserts)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
