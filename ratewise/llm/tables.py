"""Intermediate tables in shared storage, and joins that choose their form by counted size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import scratch_path

# Rows of up to three longs that a broadcast may hold: about 50 MB as a hashed relation.
BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the checkpoint folder and read it back.

    It is computed once, its lineage ends there, and a lost executor costs no recomputation.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_keys(df: DataFrame, keys: DataFrame, on, how: str) -> DataFrame:
    """Join with a written table of narrow rows, broadcast only if its count is small enough.

    Above ``BROADCAST_ROWS`` both sides are shuffled, so the result is the same at any size.
    """
    return df.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, on, how)
