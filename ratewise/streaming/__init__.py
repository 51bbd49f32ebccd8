"""Incremental jobs over the review log, run with Structured Streaming.

The per-key state (running sums, consolidated pair rows) lives in Spark's state
store and survives restarts through the query checkpoint.  Every micro-batch
emits the keys it changed (update mode); ``foreachBatch`` writes them to a folder
named by the batch id, replacing it on a re-run, so a replayed batch changes
nothing.  The target table is the latest row per key across those folders, and
``compact`` folds them into one snapshot.
"""
